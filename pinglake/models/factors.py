"""A robust multiplicative model: value = level * group factor * time-of-week factor.

The model is fitted by median polish in log space. Each step is a single grouped median, so it
scales to any number of groups and is robust to the outliers that trackers are known to send.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.casts import is_finite
from pinglake.functions.times import is_weekend
from pinglake.operators.rows import union_all
from pinglake.operators.skew import join_lookup
from pinglake.session import materialize
from pinglake.sources.warehouse import Table, column

# Pseudo-counts: each factor is shrunk toward 1 as if it had this many extra neutral samples.
_GROUP_PRIOR = 1
_SLOT_PRIOR = 5

_MEDIAN_ACCURACY = 1000

# Number of time slots: 24 weekday hours plus 24 weekend hours.
_SLOTS = 48


def model_table(name: str, description: str) -> Table:
    """Return the table definition for a factor model."""
    columns = (
        column("term", "string", "level, group or slot."),
        column("key", "string", "The group, or the hour of a weekday or weekend day."),
        column("effect", "double", "Logarithm of the level or factor."),
    )
    return Table("models", name, description, columns)


def fit(
    samples: DataFrame, target: Column, group: Column, timestamp: Column
) -> DataFrame:
    """Fit the model to a positive `target`. The result is empty if there are no samples."""
    log_samples = samples.select(
        group.alias("group"),
        _time_slot(timestamp).alias("slot"),
        F.log(target).alias("y"),
    )
    log_samples = log_samples.filter(is_finite(F.col("y")))
    level = materialize(
        log_samples.agg(F.percentile_approx("y", 0.5, _MEDIAN_ACCURACY).alias("effect"))
    )
    centred = log_samples.withColumn("y", F.col("y") - F.lit(level.first().effect))

    initial_group_effects = materialize(
        _estimate_effects(centred, "group", _GROUP_PRIOR)
    )
    residuals = _apply_effects(
        centred, initial_group_effects, initial_group_effects.count(), "group", sign=-1
    )
    slot_effects = materialize(_estimate_effects(residuals, "slot", _SLOT_PRIOR))
    group_effects = _estimate_effects(
        _apply_effects(centred, slot_effects, _SLOTS, "slot", sign=-1),
        "group",
        _GROUP_PRIOR,
    )
    level = level.dropna().withColumns({"term": F.lit("level"), "key": F.lit("")})
    return union_all([group_effects, slot_effects, level])


def predict(
    df: DataFrame, model: DataFrame, group: Column, timestamp: Column
) -> DataFrame:
    """Add `prediction`. Unseen groups and hours have a factor of 1; an empty model gives null."""
    level_effect = F.max(F.when(F.col("term") == "level", F.col("effect")))
    level, n_model_rows = model.agg(level_effect, F.count("*")).first()
    scored = df.withColumns(
        {"group": group, "slot": _time_slot(timestamp), "y": F.lit(level)}
    )
    for term in ("group", "slot"):
        scored = _apply_effects(scored, model, n_model_rows, term, sign=1)
    return scored.select(*df.columns, F.exp("y").alias("prediction"))


def _time_slot(timestamp: Column) -> Column:
    return F.concat_ws(
        " ",
        F.when(is_weekend(timestamp), "weekend").otherwise("weekday"),
        F.hour(timestamp),
    )


def _estimate_effects(residuals: DataFrame, term: str, prior: int) -> DataFrame:
    shrinkage_factor = F.count("*") / (F.count("*") + prior)
    effect = F.percentile_approx("y", 0.5, _MEDIAN_ACCURACY) * shrinkage_factor
    by_key = residuals.groupBy(F.lit(term).alias("term"), F.col(term).alias("key"))
    return by_key.agg(effect.alias("effect"))


def _apply_effects(
    df: DataFrame, model: DataFrame, n_model_rows: int, term: str, sign: int
) -> DataFrame:
    effects = model.filter(F.col("term") == term).select(
        F.col("key").alias(term), "effect"
    )
    joined = join_lookup(df, effects, [term], n_model_rows, "left")
    return joined.withColumn("y", F.col("y") + sign * F.zeroifnull("effect")).drop(
        "effect"
    )
