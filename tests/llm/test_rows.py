from collections import Counter

from pyspark.sql import functions as F

from pinglake.llm.rows import with_ranged_positions
from pinglake.session import setting
from tests.support import make_dataframe, values


def test_ranged_positions_follow_sort_order_and_split_duplicates_across_ranges(spark):
    rows = [(None, "same", 2)] * 9000 + [
        (n % 3 or None, f"{n % 500}", 1) for n in range(1000)
    ]
    input_df = make_dataframe(
        spark, "key bigint, text string, size bigint", rows
    ).repartition(5)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        positions_df = with_ranged_positions(
            input_df, "key", "text", weight=F.col("size")
        )
    running_totals = Counter()
    for key, _, position, size in values(
        positions_df, "key", "text", "position", "size"
    ):
        assert position == running_totals[key]
        running_totals[key] += size
    assert running_totals.total() == sum(size for _, _, size in rows)
    assert max(Counter(values(positions_df, "range")).values()) < len(rows) / 3
