"""Mix data sources to target weights using hierarchical token budget allocation.

The token budget is allocated top-down over a tree of domains, languages and sources. Each leaf then
samples its documents in seeded order, epoch by epoch, until its budget is exhausted. Only token
counts are shuffled: each leaf's sample reduces to a single cutoff, which is applied to the texts
without shuffling them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.rows import pack_rows, row_key, unpack_rows, with_prefix_sum
from pinglake.llm.words import word_count
from pinglake.operators.ordered import cumulative_window
from pinglake.operators.rows import all_of
from pinglake.operators.skew import join_lookup
from pinglake.session import intermediate_steps, materialize


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture configuration. Weights are relative to siblings; unlisted or null names get 1."""

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    # Fallback domain for unlisted and null sources.
    other_domain: str = "other"
    # Number of tokens to sample; defaults to the input's total token count.
    total_tokens: int | None = None
    # Maximum number of passes over a leaf's documents.
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = chain.from_iterable(level.values() for level in self.levels)
        if min(self.max_epochs - 1, self.total_tokens or 0, *weights) < 0:
            raise ValueError(
                "weights and tokens cannot be negative, and one epoch is the least"
            )

    @property
    def levels(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights


def mix_documents(
    docs: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents (`doc_id`, `text`, `lang`, `source`) and return one row per draw.

    Adds these columns:

    - `domain`, and `leaf_budget`: the token budget of the (domain, language, source) leaf.
    - `epoch` (zero-based), and `draw_order`: the seeded sort key within that epoch.
    - `n_tokens`: the value of the `tokens` expression, which defaults to the word count.
    - `used_tokens`: sums to the leaf's budget. Only a leaf's last draw can be partially used.

    Documents with no tokens are never sampled. A null language or source is treated as a regular
    value. Rows with the same id and text are sampled together, which is the only way a leaf can
    exceed its budget. The sample depends on the seed, but not on row order or partitioning.
    """
    added_cols = (
        "domain",
        "leaf_budget",
        "epoch",
        "draw_order",
        "n_tokens",
        "used_tokens",
    )
    return unpack_rows(_sample_documents(docs, recipe, tokens), *added_cols)


def resample(
    docs: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return each input row, unchanged, once for each time `mix_documents` samples it."""
    return unpack_rows(_sample_documents(docs, recipe, tokens))


def allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Allocate a `budget` to each leaf, given its `path` (domain, language, source) and `tokens`.

    A node's capacity is the total capacity of its leaves. A leaf's shortfall is redistributed to
    its siblings first, and only their combined shortfall goes to an ancestor's siblings. Leaves
    with a zero weight on their path are excluded. Budgets are integers and sum to the requested
    total unless it exceeds the capacity of the whole tree.
    """
    depths = range(1, len(recipe.levels) + 1)

    def weight_at(depth: int) -> Column:
        return _lookup_or_default(
            F.col("path")[depth - 1], recipe.levels[depth - 1], 1.0
        )

    def nodes_at(depth: int, *aggs: Column) -> DataFrame:
        is_included = all_of(weight_at(level) > 0 for level in depths)
        capacity = F.sum(
            F.when(is_included, F.col("tokens") * recipe.max_epochs)
        ).alias("capacity")
        grouped = leaves.groupBy(F.slice("path", 1, depth).alias("node")).agg(
            capacity, *aggs
        )
        return grouped.filter("capacity > 0").withColumnRenamed("node", "path")

    total = F.coalesce(F.lit(recipe.total_tokens), F.sum("tokens")).alias("total")
    budgets = nodes_at(0, total).select(
        "path", F.least("total", "capacity").alias("budget")
    )
    for depth in depths:
        parent = F.slice("path", 1, depth - 1)
        children = nodes_at(depth).withColumns(
            {"parent": parent, "weight": weight_at(depth)}
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return budgets


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at capacity."""
    capacity = F.col("capacity")
    weight = F.col("weight")
    budget = F.col("to_share")
    siblings = Window.partitionBy("parent")
    ratio_asc = siblings.orderBy(capacity / weight, "path")
    ratio_desc = siblings.orderBy((capacity / weight).desc(), F.desc("path"))
    remaining = budget - (F.sum(capacity).over(cumulative_window(ratio_asc)) - capacity)
    rate = F.max("rate").over(siblings)
    floored = F.floor("exact")
    by_remainder = siblings.orderBy(
        floored >= capacity, floored - F.col("exact"), "path"
    )
    rounds_up = F.row_number().over(by_remainder) <= budget - F.sum(floored).over(
        siblings
    )
    return (
        children.withColumn(
            "rate", remaining / F.sum(weight).over(cumulative_window(ratio_desc))
        )
        .withColumn("exact", F.least(capacity, rate * weight))
        .select("path", (floored + rounds_up.cast("int")).alias("budget"))
    )


def _sample_documents(
    docs: DataFrame, recipe: MixtureRecipe, tokens: Column | None
) -> DataFrame:
    domain = _lookup_or_default(
        F.col("source"), recipe.domain_of_source, recipe.other_domain
    )
    packed = pack_rows(
        docs,
        key=F.xxhash64(row_key()),
        path=F.array(domain, "lang", "source"),
        n_tokens=(word_count("text") if tokens is None else tokens).cast("bigint"),
    ).withColumn("leaf", F.md5(F.to_json("path")))
    plan = _build_sampling_plan(packed.drop("row"), recipe)

    last_epoch_order = _draw_order(recipe, "full_epochs")
    in_last_epoch = F.coalesce(last_epoch_order <= F.col("cut_order"), F.lit(False))
    num_draws = F.when(
        F.col("n_tokens") > 0, F.col("full_epochs") + in_last_epoch.cast("int")
    )
    epochs = F.posexplode(F.array_repeat(F.lit(0), num_draws)).alias("epoch", "draw")
    is_cutoff = (F.col("epoch") == F.col("full_epochs")) & (
        last_epoch_order == F.col("cut_order")
    )
    sampled = join_lookup(packed, plan, ["leaf"], plan.count()).select("*", epochs)
    return sampled.withColumns(
        {
            "domain": F.col("path")[0],
            "leaf_budget": F.col("budget"),
            "draw_order": _draw_order(recipe, "epoch"),
            "used_tokens": F.least("n_tokens", F.when(is_cutoff, F.col("cut_tokens"))),
        }
    )


def _build_sampling_plan(df: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Compute each leaf's budget, number of full epochs and cutoff in the final partial epoch."""
    with intermediate_steps(df.sparkSession) as steps:
        df = steps.store(df).filter("n_tokens > 0")
        leaves = steps.store(
            df.groupBy("leaf", "path").agg(F.sum("n_tokens").alias("tokens"))
        )
        leaves = steps.store(
            leaves.join(allocate_leaf_budgets(leaves, recipe), "path").selectExpr(
                "leaf",
                "budget",
                "int(budget div tokens) AS full_epochs",
                "budget % tokens AS rest",
            )
        )
        last_epoch = (
            join_lookup(df.drop("path"), leaves, ["leaf"], leaves.count())
            .filter("rest > 0")
            .groupBy("leaf", "rest", _draw_order(recipe, "full_epochs").alias("place"))
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        remaining = F.col("rest") - F.col("before")
        cutoffs = (
            with_prefix_sum(last_epoch, "leaf", ["place"], "n_tokens")
            .filter(remaining > 0)
            .groupBy("leaf")
            .agg(
                F.max("place").alias("cut_order"), F.min(remaining).alias("cut_tokens")
            )
        )
        return materialize(leaves.drop("rest").join(cutoffs, "leaf", "left"))


def _draw_order(recipe: MixtureRecipe, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(recipe.seed), epoch_col, "key")


def _lookup_or_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))
