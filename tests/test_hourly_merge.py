"""Test the shuffle cost of merging into the streaming base table, and splitting of large hours."""

from pyspark.sql import DataFrameWriter

from pinglake.plans import tables
from pinglake.plans.base import build_base
from pinglake.streaming import hourly_merge
from pinglake.streaming.hourly_merge import apply_increment, hourly_base_table
from tests.support import (
    after_noon,
    list_parquet_files,
    make_dataframe,
    make_pings,
    values,
)


def test_full_rows_are_shuffled_once_per_increment(
    spark, warehouse, monkeypatch, capsys
):
    def explain_and_write(writer, path, write=DataFrameWriter.parquet):
        if "vista" in writer._df.columns:
            writer._df.explain()
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    for load_no, overrides in enumerate(
        [{}, {"etl_update_date": after_noon(9000), "linha": 20}]
    ):
        apply_increment(
            warehouse,
            make_dataframe(spark, "staged_pings", make_pings(overrides)),
            load_no,
        )
        assert capsys.readouterr().out.count("Exchange ") == 1
    assert values(warehouse.read(hourly_base_table()), "linha", "load_no") == [(20, 1)]


def test_large_hourly_partition_is_split_and_keeps_latest_versions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(hourly_merge, "PINGS_PER_SHARE", 10)
    initial = [
        {"timestamp_gps": after_noon(n), "etl_update_date": after_noon(99)}
        for n in range(40)
    ]
    capture_times = [None, after_noon(98), after_noon(99), after_noon(100)]
    updates = [
        {**ping, "etl_update_date": ts, "linha": 20}
        for ping, ts in zip(initial, capture_times)
    ]
    rows = make_pings(*initial, *updates)
    table = hourly_base_table()
    all_pings_df = make_dataframe(spark, "staged_pings", rows)
    apply_increment(warehouse, make_dataframe(spark, "staged_pings", rows[:40]), 0)
    apply_increment(warehouse, all_pings_df, 1)
    stored_df = warehouse.read(table)
    assert values(stored_df, *tables.BASE.column_names) == values(
        build_base(all_pings_df)
    )
    assert values(stored_df.filter("load_no = 1"), "timestamp_gps") == [
        after_noon(2),
        after_noon(3),
    ]
    assert len(list_parquet_files(warehouse.path(table))) > 1


def test_hot_key_is_deduplicated_before_repartitioning(spark, warehouse, monkeypatch):
    row_counts = []

    def repartition_spy(df, sizes, repartition=hourly_merge._dealt):
        row_counts.append(df.count())
        return repartition(df, sizes)

    monkeypatch.setattr(hourly_merge, "PINGS_PER_SHARE", 10)
    monkeypatch.setattr(hourly_merge, "_dealt", repartition_spy)
    skewed_pings = make_pings(
        *[{"linha": n} for n in range(30)],
        {"timestamp_gps": after_noon(3600), "linha": 7}
    )
    apply_increment(warehouse, make_dataframe(spark, "staged_pings", skewed_pings), 0)
    assert row_counts == [2]
    assert values(warehouse.read(hourly_base_table()), "linha") == [7, 29]
