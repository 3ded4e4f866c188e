"""Tests for table layout, metadata and recovery from interrupted writes."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pinglake import session
from pinglake.sources.catalog import publish, describe_published_columns
from pinglake.sources.warehouse import Table, Warehouse, column
from tests.support import list_parquet_files, make_dataframe, values

COUNTS_TABLE = Table(
    layer="examples",
    name="counts",
    description="A table's description.",
    columns=(column("day", "int", "The day."), column("n", "bigint", "The count.")),
    partition_by="day",
    cluster_by=("n",),
)


@pytest.fixture
def counts(spark):
    return lambda *rows: make_dataframe(spark, "day int, n bigint", list(rows))


def test_table_is_empty_before_first_write(warehouse):
    assert values(warehouse.read(COUNTS_TABLE)) == []
    assert warehouse.read(COUNTS_TABLE, ["1"]).dtypes == [
        ("day", "int"),
        ("n", "bigint"),
    ]


def test_replace_overwrites_table_with_sorted_rows_and_metadata(warehouse, counts):
    warehouse.replace(COUNTS_TABLE, counts((1, 5)))
    warehouse.replace(COUNTS_TABLE, counts((2, 9), (2, 3), (2, 7)))
    assert warehouse.partitions(COUNTS_TABLE) == ["2"]
    [relative_path] = list_parquet_files(warehouse.path(COUNTS_TABLE))
    parquet_file = pq.ParquetFile(Path(warehouse.path(COUNTS_TABLE), relative_path))
    assert parquet_file.read()["n"].to_pylist() == [3, 7, 9]
    assert "The count." in str(parquet_file.metadata.metadata)
    assert warehouse.describe(COUNTS_TABLE) == {
        "description": "A table's description.",
        "partition_by": "day",
        "columns": {"day": "The day.", "n": "The count."},
    }


def test_replace_is_atomic(warehouse, counts):
    snapshot_df = warehouse.replace(COUNTS_TABLE, counts((1, 1), (2, 2)))
    original_metadata = warehouse.describe(COUNTS_TABLE)
    failing_df = counts((3, 3), (4, 0)).withColumn("n", F.expr("12 div n"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            replace(COUNTS_TABLE, partition_by=None, cluster_by=()), failing_df
        )
    assert values(warehouse.read(COUNTS_TABLE)) == [(1, 1), (2, 2)]
    assert warehouse.describe(COUNTS_TABLE) == original_metadata
    assert values(warehouse.replace(COUNTS_TABLE, snapshot_df.filter("n > 1"))) == [
        (2, 2)
    ]
    assert values(snapshot_df) == [(1, 1), (2, 2)]


def test_every_write_refreshes_published_table(spark, warehouse, counts, tmp_path):
    warehouse.replace(COUNTS_TABLE, counts((1, 1)))
    publish(warehouse, COUNTS_TABLE)
    warehouse.replace(COUNTS_TABLE, counts((2, 2)))
    warehouse.replace_partitions(COUNTS_TABLE, counts((3, 3)))
    Warehouse(spark, str(tmp_path / "other")).replace(COUNTS_TABLE, counts((4, 4)))
    assert values(spark.table("examples.counts"), "day") == [2, 3]


def test_steps_clean_up_only_their_own_intermediate_tables(spark):
    with session.Steps(spark) as steps:
        intermediate_df = steps.store(spark.range(3))
        result_df = session.materialize(intermediate_df)
        files = intermediate_df.inputFiles()
    assert files and not any(Path(uri.removeprefix("file:")).exists() for uri in files)
    assert values(result_df, "id") == [0, 1, 2]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    warehouse, counts
):
    warehouse.replace(COUNTS_TABLE, counts((1, 1), (2, 2), (3, 3)))
    files_before = list_parquet_files(f"{warehouse.path(COUNTS_TABLE)}/day=1")
    warehouse.replace_partitions(
        COUNTS_TABLE, counts((2, 20), (4, 40)), ["2", "3", "4", "5"]
    )
    assert values(warehouse.read(COUNTS_TABLE)) == [(1, 1), (2, 20), (4, 40)]
    assert list_parquet_files(f"{warehouse.path(COUNTS_TABLE)}/day=1") == files_before


def test_replace_partitions_rejects_mismatched_partitioning(warehouse, counts):
    warehouse.replace(replace(COUNTS_TABLE, partition_by=None), counts((1, 1)))
    with pytest.raises(ValueError, match="another job keeps"):
        warehouse.replace_partitions(COUNTS_TABLE, counts((2, 2)))


@pytest.mark.parametrize("before", [[(1, 1), (2, 2)], []])
def test_update_interrupted_between_partition_swaps_is_rolled_back(
    warehouse, counts, before
):
    def add_ten(existing_df):
        return existing_df.withColumn("n", F.col("n") + 10).union(counts((3, 30)))

    def fail_after_partial_write(
        self, table, df, partitions, original_write=Warehouse.replace_partitions
    ):
        original_write(self, table, df.filter("day <> 2"), partitions)
        raise InterruptedError

    warehouse.replace(COUNTS_TABLE, counts(*before))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", fail_after_partial_write)
        warehouse.revise_partitions(COUNTS_TABLE, ["1", "2", "3"], add_ten)
    warehouse.revise_partitions(COUNTS_TABLE, ["1", "2", "3"], add_ten)
    warehouse.recover(COUNTS_TABLE)
    assert values(warehouse.read(COUNTS_TABLE)) == [
        *[(day, n + 10) for day, n in before],
        (3, 30),
    ]


def test_published_table_preserves_descriptions_after_refresh(spark, warehouse, counts):
    for rows in ([(1, 1)], [(2, 2), (3, 3)]):
        warehouse.replace(COUNTS_TABLE, counts(*rows))
        publish(warehouse, COUNTS_TABLE)
    assert values(spark.sql("SELECT day, n FROM examples.counts")) == [(2, 2), (3, 3)]
    assert values(describe_published_columns(spark, COUNTS_TABLE)) == [
        (
            "examples",
            "day",
            "int",
            True,
            2,
            "counts",
            "A table's description.",
            "The day.",
        ),
        (
            "examples",
            "n",
            "bigint",
            False,
            2,
            "counts",
            "A table's description.",
            "The count.",
        ),
    ]


def test_publish_never_drops_managed_table(spark, warehouse, counts):
    counts((1, 1)).write.saveAsTable("default.counts")
    with pytest.raises(ValueError, match="not an external table"):
        publish(warehouse, replace(COUNTS_TABLE, layer="default"))
    assert values(spark.table("default.counts")) == [(1, 1)]


@pytest.fixture
def name_shared_folder(spark, monkeypatch):
    """Provide a function that mocks `spark.checkpoint.dir`, which a running session cannot change."""

    def set_checkpoint_dir(
        checkpoint_dir: str | None, original_get=spark.conf.get
    ) -> None:
        def get_conf(key: str, *default):
            return (
                checkpoint_dir
                if key == "spark.checkpoint.dir"
                else original_get(key, *default)
            )

        monkeypatch.setattr(spark.conf, "get", get_conf)

    return set_checkpoint_dir


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, tmp_path, name_shared_folder
):
    name_shared_folder(str(tmp_path))
    assert values(session.materialize(spark.range(3)), "id") == [0, 1, 2]
    assert list_parquet_files(tmp_path)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch, name_shared_folder):
    name_shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)
