"""Test data builders and helpers for comparing a query's output with its reference SQL."""

import json
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from pinglake.sources.datasets import SCHEMAS
from pinglake.sources.landing import LandingFolders
from pinglake.sources.warehouse import Table, Warehouse
from pinglake.statements import load_statement

NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def after_noon(seconds: float) -> datetime:
    """Return `NOON` offset by the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating missing keys as null.

    `schema` is either a DDL string or a table name in `SCHEMAS`.
    """
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    names = [name for name, _ in columns]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in columns])
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_data_dir(folder: Path, **tables: list) -> str:
    """Write each table to `folder` as Parquet and return the path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_pings(*overrides: dict) -> list[dict]:
    """Build one staged ping per dict of overrides to the defaults, with record IDs from 1."""
    rows = []
    for record_id, override in enumerate(overrides, start=1):
        event_time = override.get("timestamp_gps") or NOON
        defaults = {
            "record_id": record_id,
            "id_veiculo": "A",
            "linha": 10,
            "latitude": -22.9,
            "longitude": -43.4,
            "timestamp_gps": event_time,
            "velocidade": 30.0,
            "sentido": "ida",
            "ignicao": 1,
            "etl_update_date": event_time + timedelta(seconds=20),
            "loaded_at": event_time + timedelta(minutes=5),
        }
        rows.append(defaults | override)
    return rows


def make_poll(
    poll_id: int, seconds: float, collector_id: int = 1, **overrides
) -> tuple:
    """Build a feed poll row with one vehicle, applying overrides to its default JSON fields."""
    epoch_ms = (after_noon(seconds) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    defaults = {
        "codigo": "A",
        "linha": 10,
        "latitude": -22.9,
        "longitude": -43.4,
        "dataHora": epoch_ms,
    }
    return (
        poll_id,
        collector_id,
        after_noon(seconds),
        json.dumps({"veiculos": [defaults | overrides]}),
        None,
    )


def write_landing_file(
    landing: LandingFolders, name: str, text: str, landed_at: datetime
) -> None:
    """Write a file to the landing zone and set its modification time to `landed_at` (UTC)."""
    path = Path(landing.root, "staging", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (landed_at.replace(tzinfo=UTC).timestamp(),) * 2)


@contextmanager
def stopped_while_writing(table: Table, only: str = "false") -> Iterator[None]:
    """Simulate a partial write to `table` and assert that the enclosed job fails.

    The failure is raised after any partitions being replaced have been cleared and the rows
    matching the `only` predicate have been written.
    """

    def inject_failure(write):
        def write_partially(warehouse, target_table, df, *partitions):
            if warehouse.path(target_table) != warehouse.path(table):
                return write(warehouse, target_table, df, *partitions)
            write(warehouse, target_table, df.filter(only), *partitions)
            raise InterruptedError("stopped by the test")

        return write_partially

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        for name in ("replace_partitions", "append"):
            patch.setattr(Warehouse, name, inject_failure(getattr(Warehouse, name)))
        yield


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if exactly one column is requested."""
    rows = _sort_rows(
        [tuple(row) for row in df.select(*columns or df.columns).collect()]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def fetch_statement_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement against a data directory and return its rows."""
    return run_sql(data_dir, load_statement(name)).to_pylist()


def list_parquet_files(folder: Path | str) -> set[str]:
    """Return relative paths of Parquet files under `folder`. Every write uses new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        if got != wanted and not all(map(_values_match, got, wanted)):
            assert got == wanted


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return _sort_rows(
        list(zip(*[column.to_pylist() for column in columns_floats_last]))
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-7)
    return got == wanted
