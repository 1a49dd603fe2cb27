"""Helpers for building small test tables and collecting results. All tickets are synthetic."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from guichet.schemas import MESSAGE_SCHEMA, TICKET_TOPIC
from guichet.sources.logs import FolderLog

MONDAY = datetime(2026, 3, 2, tzinfo=UTC)


def at(**since_monday: float) -> datetime:
    return MONDAY + timedelta(**since_monday)


def make_ticket(ticket_id: int | None = 1, **overrides) -> dict:
    """Build a ticket from valid defaults, applying any field `overrides`."""
    return {
        "ticket_id": ticket_id,
        "client_id": 1000,
        "created_at": "2026-03-02T00:00:00",
        "demande": "Écran figé",
        "type_demande": "technique",
        "priorite": "basse",
        **overrides,
    }


def make_message(
    offset: int,
    value: Mapping | str | bytes | None,
    partition: int = 0,
    sent: datetime = MONDAY,
    key: bytes | None = None,
    topic: str = TICKET_TOPIC,
) -> dict:
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": topic,
        "msg_key": key,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "msg_ts": sent,
        "msg_ts_type": 0,
    }


def messages(values: Iterable, first_offset: int = 0, **message_kwargs) -> list[dict]:
    """Build one message per value, at consecutive offsets."""
    return [
        make_message(offset, value, **message_kwargs)
        for offset, value in enumerate(values, first_offset)
    ]


def make_df(
    spark: SparkSession, records: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def write_parquet(path: Path, records: Iterable, schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, schema), path)
    return str(path)


def append_messages(log: FolderLog, records: Iterable[dict]) -> Path:
    """Append messages to a log as a new Parquet file and return its path."""
    folder = Path(log.path.removeprefix("file:"))
    filename = f"{uuid.uuid4().hex}.parquet"
    return Path(write_parquet(folder / f"_{filename}", records, MESSAGE_SCHEMA)).rename(
        folder / filename
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries. Unlike ``collect``, this returns timestamps in UTC."""
    table = df.toArrow()
    return table.cast(to_arrow_schema(df.schema)).to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def collect_multiset(result: DataFrame | Iterable[Mapping | tuple]) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    records = collect_dicts(result) if isinstance(result, DataFrame) else result
    return Counter(
        tuple(row.values()) if isinstance(row, Mapping) else row for row in records
    )


def read_output_lines(folder: str) -> list[str]:
    """Read all lines from an output folder's part files, in filename order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def _to_arrow_table(records: Iterable, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
