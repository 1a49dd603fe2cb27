"""Tests for scratch directories, file formats and streaming sink tables."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from guichet.errors import SettingsError
from guichet.sinks.batch_tables import AppendTable, SnapshotTable, UpsertTable
from guichet.sources import files
from guichet.storage import (
    Location,
    Workspace,
    materialize,
    require_apart,
    scratch_scope,
    get_shared_root,
)
from tests.awkward import TEXTS
from tests.builders import (
    at,
    collect_multiset,
    make_df,
    read_output_lines,
    collect_tuples,
)

COUNTS_SCHEMA = "name string, total long"


def test_workspace_uses_shared_root_and_cleans_up_on_exit(spark):
    with Workspace(spark) as workspace:
        df = workspace.materialize(spark.range(3))
        assert df.count() == 3
        assert Location(spark, df.inputFiles()[0]).overlaps(
            Location(spark, get_shared_root(spark))
        )
    assert not workspace.exists()
    assert Location(spark, get_shared_root(spark)).exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    external_workspace = Workspace(spark)
    with scratch_scope():
        outer_df = materialize(spark.range(3))
        with scratch_scope():
            inner_path = materialize(outer_df).inputFiles()[0]
        assert not Location(spark, inner_path).exists()
        result_df = external_workspace.materialize(outer_df)
    assert not Location(spark, outer_df.inputFiles()[0]).exists()
    assert result_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_root(cluster_session) == "hdfs:///shared"


def test_discard_rejects_paths_outside_workspace(spark):
    with Workspace(spark) as workspace, pytest.raises(ValueError, match="outside"):
        workspace.discard("../neighbour")


@pytest.mark.parametrize(
    "destination", ["/data/in", "file:/data/in/out", "/data", "/data/x/../in"]
)
def test_rejects_destination_overlapping_source(spark, destination):
    require_apart(spark, "/data/input", "/data/in")
    with pytest.raises(SettingsError, match="overlaps"):
        require_apart(spark, "/data/in", destination)


@pytest.mark.parametrize(
    "name", ["PARQUET", "CSV", "JSON_LINES", "JSON_LINES_WITH_NULLS"]
)
def test_file_formats_round_trip(spark, folder, name):
    file_format = getattr(files, name)
    schema = "text string, time timestamp, last string"
    rows = [(text, at(microseconds=1), text) for text in TEXTS]
    rows += [(None, None, None), ("old", datetime(1582, 10, 10, tzinfo=UTC), None)]
    for input_rows in (rows, []):
        file_format.write(make_df(spark, input_rows, schema), folder)
        assert collect_multiset(
            file_format.read(spark, folder, schema)
        ) == collect_multiset(input_rows)


@pytest.mark.parametrize(
    ("file_format", "lines"),
    [
        (files.JSON_LINES, ['{"name":"é\\"","total":1}', '{"total":2}']),
        (
            files.JSON_LINES_WITH_NULLS,
            ['{"name":"é\\"","total":1}', '{"name":null,"total":2}'],
        ),
        (files.CSV, ["name,total", '"é""",1', ",2"]),
    ],
)
def test_text_formats_write_expected_lines(spark, folder, file_format, lines):
    file_format.write(
        make_df(spark, [('é"', 1), (None, 2)], COUNTS_SCHEMA).coalesce(1), folder
    )
    assert read_output_lines(folder) == lines


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = AppendTable(spark, folder, COUNTS_SCHEMA)
    assert collect_tuples(table.read()) == []
    for batch_id in (0, 1, 1):
        table.write(make_df(spark, [("a", batch_id)], COUNTS_SCHEMA), batch_id)
    assert collect_multiset(table.read()) == collect_multiset([("a", 0), ("a", 1)])


def test_read_ignores_uncommitted_batch(spark, folder):
    table = SnapshotTable(spark, folder, COUNTS_SCHEMA)
    table.write(make_df(spark, [("old", 1)], COUNTS_SCHEMA), 0, reached=5)
    make_df(spark, [("half", 1)], COUNTS_SCHEMA).write.parquet(
        str(Path(folder, "batch-1"))
    )
    assert (collect_tuples(table.read()), table.notes()) == (
        [("old", 1)],
        {"reached": 5},
    )
    table.write(make_df(spark, [("new", 2)], COUNTS_SCHEMA), 1, reached=9)
    assert (collect_tuples(table.read()), table.notes()) == (
        [("new", 2)],
        {"reached": 9},
    )


def test_upsert_keeps_latest_row_per_key_and_compacts_batches(spark, folder):
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["name"])
    expected = {}
    table.merge_every, table.grace = 2, timedelta()
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        changes = {
            None: batch_id,
            "abc"[batch_id % 3]: batch_id or None,
            f"only {batch_id}": 1,
        }
        table.upsert(make_df(spark, changes.items(), COUNTS_SCHEMA), batch_id)
        expected |= changes
        assert collect_multiset(table.read()) == collect_multiset(expected.items())
    assert table.live_folders() == {"merged-4": 4, "batch-4": 1, "batch-5": 1}


def test_append_compacts_batches_without_losing_rows(spark, folder):
    table = AppendTable(spark, folder, "id long")
    table.grace = timedelta()
    for batch_id in range(100):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_multiset(table.read()) == collect_multiset(zip(range(100)))
    assert len(table.live_folders()) == len(list(Path(folder).iterdir())) == 10


def test_writer_expires_only_its_own_snapshots_after_grace_period(spark, folder):
    previous_writer, table = (SnapshotTable(spark, folder, "id long") for _ in range(2))
    previous_writer.write(spark.range(1), 0)
    for batch_id in (1, 2, 3):
        table.write(spark.range(1), batch_id)
    assert table.batches() == [0, 1, 2, 3]
    table.grace = timedelta()
    table.write(spark.range(1), 4)
    assert table.batches() == [0, 3, 4]
