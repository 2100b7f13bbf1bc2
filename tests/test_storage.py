"""Tests for scratch storage and versioned tables."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gatesight.parallel import ROWS_PER_TASK_SETTING, run_concurrently
from gatesight.sources import files, scratch
from gatesight.sources.output import OutputDirectory
from gatesight.sources.upsert import upsert
from gatesight.sources.versioned import MergeOnReadTable, VersionedTable, latest_per_key
from tests.support import column, configured, collect_records, stopping_at


def test_scope_cleans_up_only_its_own_temp_folders(spark):
    def create_folder() -> Path:
        return Path(urlparse(scratch.create_temp_folder(spark, "test")).path)

    unscoped_folder = create_folder()
    with scratch.scope():
        scoped_folders = [create_folder(), *run_concurrently(spark, [create_folder])]
        assert all(folder.is_dir() for folder in scoped_folders)

    assert unscoped_folder.is_dir() and not any(
        folder.exists() for folder in scoped_folders
    )
    assert unscoped_folder.parent == Path(urlparse(scratch.get_shared_root(spark)).path)


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///checkpoints"
    assert scratch.get_shared_root(mock_spark) == "hdfs:///checkpoints"


def test_output_directory_overwrites_only_its_own_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    for row_count in (5, 2):
        written_df = OutputDirectory(spark, str(tmp_path)).write(
            "ours", spark.range(row_count)
        )
    with pytest.raises(FileExistsError):
        OutputDirectory(spark, str(tmp_path)).write("theirs", spark.range(1))
    assert (
        written_df.count(),
        spark.read.parquet(str(tmp_path / "theirs")).count(),
    ) == (2, 3)


def test_upsert_rejects_table_with_different_partitioning(spark, tmp_path):
    df = spark.range(3).withColumn("day", F.current_date())
    df.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="partitioned by day"):
        upsert(df, str(tmp_path / "flat"), "id", "day")


def test_large_upsert_has_bounded_rows_per_task(spark, tmp_path):
    def create_range_df(start: int, end: int, state: str):
        day = F.date_from_unix_date(F.lit(0))
        return spark.range(start, end, 1, 2).withColumns(
            {"state": F.lit(state), "day": day}
        )

    path = str(tmp_path / "table")
    create_range_df(0, 60_000, "old").write.parquet(path, partitionBy="day")
    with configured(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        with stopping_at(
            files,
            "write_note",
            lambda _, marker_path, __: marker_path.endswith("_APPLIED"),
        ):
            upsert(create_range_df(59_900, 60_100, "new"), path, "id", "day")

    (journal_entry,) = Path(path, "_journal").iterdir()
    rows_per_task_df = (
        spark.read.parquet(str(journal_entry)).groupBy("_metadata.file_path").count()
    )
    assert max(column(rows_per_task_df, "count")) < 2_500
    states = column(spark.read.parquet(path), "state", "id")
    assert states == ["old"] * 59_900 + ["new"] * 200


def test_version_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(0, spark.range(2))
    with stopping_at(files, "write_note"):
        table.commit(1, spark.range(2, 4))
    assert column(table.read(), "id", "id") == [0, 1]

    for _ in range(2):
        table.commit(1, spark.range(2, 4))
    assert column(table.read(), "id", "id") == [0, 1, 2, 3]


def test_upserts_keep_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), latest_per_key("id"), snapshot_every=2
    )
    for version in range(5):
        table.commit(
            version,
            spark.range(version, version + 2).withColumn("written_in", F.lit(version)),
        )

    def read_versions_by_id(before: int | None) -> dict[int, int]:
        return {
            row["id"]: row["written_in"]
            for row in collect_records(table.content(before))
        }

    assert table.snapshots.versions() == [1, 3]
    assert read_versions_by_id(None) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert read_versions_by_id(3) == {0: 0, 1: 1, 2: 2, 3: 2}
    assert table.content(before=0) is None


def test_consecutive_versions_skip_directory_listing_unless_metadata_is_truncated(
    spark, tmp_path
):
    table = MergeOnReadTable(
        spark, str(tmp_path), latest_per_key("id"), snapshot_every=2
    )
    table.commit(0, spark.range(1))
    with mock.patch.object(files, "folders_with", side_effect=AssertionError("listed")):
        for version in (1, 2, 2):
            table.commit(version, spark.range(version, version + 1))
        assert column(table.content(before=3), "id", "id") == [0, 1, 2]
        assert table.changes.latest(before=3) == [2]

    files.write_note(spark, table.changes.note(2, "_layers.json"), "[[1], [")
    assert column(table.content(before=3), "id", "id") == [0, 1, 2]
    assert (
        table.changes.latest(before=9) == [2] and table.changes.latest(before=0) == []
    )
