"""File formats with the read and write options needed for a lossless round trip."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from guichet.errors import MissingInputError
from guichet.schemas import TICKET_FIELDS

Options = Mapping[str, str | bool]


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Options = field(default_factory=dict)
    write_options: Options = field(default_factory=dict)
    read_options: Options = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` as a folder of part files, overwriting any existing output."""
        options = {**self.options, **self.write_options}
        df.write.format(self.name).options(**options).mode("overwrite").save(path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read with an explicit schema, which also handles empty files and omitted null fields."""
        options = {**self.options, **self.read_options}
        return spark.read.format(self.name).options(**options).schema(schema).load(path)


# By default, text formats truncate timestamps to milliseconds and use the session time zone.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json", _TIMESTAMP_OPTIONS, write_options={"ignoreNullFields": True}
)
JSON_LINES_WITH_NULLS = FileFormat(
    "json", _TIMESTAMP_OPTIONS, write_options={"ignoreNullFields": False}
)

# Quotes are escaped by doubling (RFC 4180). Null is an empty field; an empty string is "".
CSV = FileFormat(
    "csv",
    {**_TIMESTAMP_OPTIONS, "header": True, "escape": '"', "lineSep": "\n"},
    write_options={"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
    # An empty field is always read as null. A quoted "" would be too, unless nullValue is set to
    # a sentinel that no file contains.
    read_options={"multiLine": True, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"},
)


def read_tickets(
    spark: SparkSession, path: str, required: Sequence[str] = TICKET_FIELDS
) -> DataFrame:
    """Read all columns of a Parquet ticket file or folder, checking that `required` ones exist."""
    try:
        tickets = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingInputError(
            f"There are no Parquet files of tickets at {path}"
        ) from error
    if missing := [name for name in required if name not in tickets.columns]:
        raise MissingInputError(
            f"The tickets at {path} lack the columns {', '.join(missing)}"
        )
    return tickets
