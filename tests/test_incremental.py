"""Test low-cost metric upserts and exact incremental loads with late and corrected pings."""

from datetime import date

import pytest

from pinglake.plans import incremental, jobs, tables
from pinglake.sources.datasets import read_dataset
from pinglake.sources.landing import LandingArchive
from pinglake.statements import load_statement
from tests.support import (
    assert_same_table,
    after_noon,
    list_parquet_files,
    make_dataframe,
    make_pings,
    run_sql,
    stopped_while_writing,
    values,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def staged(spark):
    return lambda *overrides: make_dataframe(
        spark, "staged_pings", make_pings(*overrides)
    )


@pytest.fixture
def upsert(warehouse, staged):
    def run_upsert(run_no: int, *overrides: dict) -> list[tuple]:
        incremental.upsert_metrics(warehouse, staged(*overrides), run_no)
        return values(
            warehouse.read(tables.METRICS_BY_RUN), "linha", "total_registros", "run_no"
        )

    return run_upsert


@pytest.fixture
def load(warehouse, staged):
    def run_load(load_no: int, *overrides: dict) -> list[tuple]:
        incremental.apply_load(warehouse, staged(*overrides), load_no)
        return values(
            warehouse.read(tables.METRICS_BY_LOAD),
            "linha",
            "total_registros",
            "load_no",
        )

    return run_load


def test_upsert_writes_all_groups_when_target_has_no_capture_time(upsert):
    assert upsert(1) == []
    assert upsert(2, {"etl_update_date": None}) == [(10, 1, 2)]
    assert upsert(3, {"etl_update_date": None}) == [(10, 1, 3)]


def test_upsert_replaces_null_line_group_without_duplicating(upsert):
    first = {"linha": None}
    second = {"linha": None, "timestamp_gps": after_noon(60)}
    assert upsert(1, first) == [(None, 1, 1)]
    assert upsert(2, first, second) == [(None, 2, 2)]
    assert upsert(3, first, second) == [(None, 2, 2)]


def test_upsert_misses_late_groups_and_keeps_stale_groups(upsert):
    late = {"id_veiculo": "B", "linha": 20}
    corrected = {"linha": 30, "etl_update_date": after_noon(99)}
    upsert(1, {})
    assert upsert(2, {}, late, corrected) == [(10, 1, 1), (30, 1, 2)]


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse, upsert):
    upsert(1, {})
    files_before = list_parquet_files(warehouse.path(tables.METRICS))
    assert upsert(2, {}, {"timestamp_gps": after_noon(SECONDS_PER_DAY)}) == [
        (10, 1, 1),
        (10, 1, 2),
    ]
    assert files_before < list_parquet_files(warehouse.path(tables.METRICS))


def test_upsert_can_be_retried_after_writing_only_latest_partition(upsert):
    overrides = [
        {},
        {"timestamp_gps": after_noon(60)},
        {"timestamp_gps": after_noon(SECONDS_PER_DAY)},
    ]
    upsert(1, {})
    with stopped_while_writing(tables.METRICS, only="data = '2024-03-02'"):
        upsert(2, *overrides)
    assert upsert(2, *overrides) == [(10, 1, 2), (10, 2, 2)]


def test_load_counts_late_pings_and_removes_stale_groups(load):
    late = {"id_veiculo": "B", "linha": 20}
    corrected = {"linha": 30, "etl_update_date": after_noon(99)}
    load(1, {})
    assert load(2, late, corrected) == [(20, 1, 2), (30, 1, 2)]


def test_correction_can_empty_date_partition(load):
    load(1, {}, {"linha": 20, "timestamp_gps": after_noon(SECONDS_PER_DAY)})
    assert load(2, {"latitude": 0.0, "etl_update_date": after_noon(99)}) == [(20, 1, 1)]


def test_load_ignores_older_incomplete_and_duplicate_versions(warehouse, load):
    older = {"linha": 20, "etl_update_date": after_noon(1)}
    incomplete = {"linha": 30, "latitude": None, "etl_update_date": after_noon(99)}
    load(1, {})
    load(2, {}, older, incomplete, {"linha": 40, "etl_update_date": None})
    base_df = warehouse.read(incremental.merged_base_table())
    assert values(base_df, "linha", "record_id", "load_no") == [(10, 1, 1)]


@pytest.mark.parametrize(
    "table", [tables.BASE, tables.METRICS], ids=lambda table: table.layer
)
def test_interrupted_load_can_be_retried(load, table):
    load(1, {})
    with stopped_while_writing(table):
        load(2, {"timestamp_gps": after_noon(60)})
    assert load(2, {"timestamp_gps": after_noon(60)}) == [(10, 2, 2)]


def test_daily_runs_resume_after_interruption(spark, warehouse, odd_dir):
    archive = LandingArchive(read_dataset(spark, odd_dir, "landing_files"))
    jobs.catch_up_daily_runs(
        LandingArchive(archive.files(date(2024, 2, 27))), warehouse
    )
    with stopped_while_writing(tables.METRICS):
        jobs.catch_up_daily_runs(archive, warehouse)
    metrics_df = jobs.catch_up_daily_runs(archive, warehouse)
    assert_same_table(
        metrics_df.toArrow(), run_sql(odd_dir, load_statement("daily_layer_runs"))
    )
