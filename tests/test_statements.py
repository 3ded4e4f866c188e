"""Compare each query that has a SQL equivalent against it on ordinary, skewed, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from pinglake.queries import QUERIES
from pinglake.sources.datasets import SCHEMAS
from pinglake.statements import has_statement, load_statement
from tests.support import assert_same_table, run_sql

# Introduce skew: one collector, folder, vehicle, plate, line and record each get a large share of rows.
SKEWED_TABLE_SQL = {
    "feed_polls": "SELECT * REPLACE (least(collector_id, 2) AS collector_id) FROM feed_polls",
    "landing_files": """
        SELECT * REPLACE ('staging/2024/02/29/' || file_id || '.csv' AS file_path)
        FROM landing_files""",
    "staged_pings": """
        WITH pings AS (
            SELECT * REPLACE (
                if(record_id % 2 = 0, '00000000', id_veiculo) AS id_veiculo,
                if(record_id % 3 = 0, 'AAA', placa) AS placa,
                if(record_id % 5 < 2, 135, linha) AS linha)
            FROM staged_pings)
        FROM pings
        UNION ALL
        SELECT copied.* FROM (FROM pings ORDER BY record_id LIMIT 1) AS copied, range(11000)""",
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir, tmp_path_factory) -> dict[str, str]:
    skewed_dir = tmp_path_factory.mktemp("skewed")
    for name in SCHEMAS:
        table = run_sql(data_dir, SKEWED_TABLE_SQL.get(name, f"FROM {name}"))
        pq.write_table(table, skewed_dir / f"{name}.parquet")
    return {
        "ordinary": data_dir,
        "skewed": str(skewed_dir),
        "odd": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
@pytest.mark.parametrize("tables", ["ordinary", "skewed", "odd", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], load_statement(name))
    assert expected.num_rows > 0 or tables != "ordinary"
    assert_same_table(results[name, tables].result(), expected)
