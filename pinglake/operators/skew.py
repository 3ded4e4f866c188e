"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.operators.rows import all_of
from pinglake.session import materialize

# Lookup rows hold only a few numeric values, so this caps a broadcast at tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
LOOKUP_REPLICATION_FACTOR = 64

# A group is hot if it has more than HOT_ROWS rows and more than 1/MAX_HOT_GROUPS of all rows,
# so there are always fewer than MAX_HOT_GROUPS hot groups.
HOT_ROWS = 10_000
MAX_HOT_GROUPS = 100_000

_MIN_SALT_BUCKETS = 256


def get_num_salt_buckets(df: DataFrame) -> int:
    """Return a salt bucket count large enough to spread a key across all shuffle partitions."""
    return max(
        _MIN_SALT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, using salting to handle skewed join keys in `df`.

    The salt is a hash of the column `by`. Each lookup row is replicated only to the salt buckets
    in which its key occurs, so rare keys add no replicas. `df` is read twice, once for its keys.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(by), get_num_salt_buckets(df)))
    salted_lookup_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup table of at most `max_lookup_rows` fixed-width rows.

    A small lookup is broadcast. A larger one is replicated `LOOKUP_REPLICATION_FACTOR` times and
    each fact row joins to one replica, chosen by a hash of its values, which spreads hot keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        lookup_df = F.broadcast(lookup_df)
    else:
        replica_ids = F.sequence(F.lit(0), F.lit(LOOKUP_REPLICATION_FACTOR - 1))
        lookup_df = lookup_df.withColumn("_copy", F.explode(replica_ids)).hint("merge")
        conditions.append(
            F.pmod(F.xxhash64(*fact_df.columns), LOOKUP_REPLICATION_FACTOR)
            == F.col("_copy")
        )
    return fact_df.join(lookup_df, all_of(conditions), how).drop(
        "_copy", *key_aliases.values()
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column] = (),
    min_rows: int = 1,
    hot_rows: int = HOT_ROWS,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add group-level aggregates to each row, dropping groups with fewer than `min_rows` rows.

    Aggregates of hot groups are broadcast to avoid shuffling their rows. The join is null-safe.
    """
    keyed_df = df.withColumn("_group", F.struct(*keys))
    totals_df = store(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .filter(F.col("_rows") >= min_rows)
        .withColumn("_group", F.struct(*keys))
        .drop(*keys)
    )
    total_rows, max_group_rows = (
        totals_df.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    hot_threshold = max(hot_rows, total_rows // MAX_HOT_GROUPS)
    if max_group_rows <= hot_threshold:
        return keyed_df.join(totals_df, "_group").drop("_group", "_rows")

    is_hot = F.col("_rows") > hot_threshold
    hot_totals_df = F.broadcast(totals_df.filter(is_hot))
    non_hot_df = keyed_df.join(hot_totals_df, "_group", "left_anti").join(
        totals_df.filter(~is_hot), "_group"
    )
    return (
        keyed_df.join(hot_totals_df, "_group")
        .unionByName(non_hot_df)
        .drop("_group", "_rows")
    )
