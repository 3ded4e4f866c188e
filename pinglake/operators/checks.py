"""Declarative data-quality checks, evaluated in a single pass over a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.operators.rows import union_all


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row where the column is null."""

    column: str
    name = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure per row whose value is not in `values`; nulls pass."""

    column: str
    values: tuple
    name = "accepted_values"

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange:
    """Counts one failure per row whose value is outside the inclusive bounds; nulls pass."""

    column: str
    low: float = float("-inf")
    high: float = float("inf")
    name = "in_range"

    def too_low(self) -> Column:
        return F.col(self.column) < self.low

    def too_high(self) -> Column:
        return F.col(self.column) > self.high

    def fails(self) -> Column:
        return self.too_low() | self.too_high()


@dataclass(frozen=True)
class Unique:
    """Counts one failure per duplicated combination of values; nulls compare equal."""

    columns: tuple[str, ...]
    name = "unique_combination"

    @property
    def column(self) -> str:
        return ",".join(self.columns)


RowCheck = NotNull | AcceptedValues | InRange
Check = RowCheck | Unique


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return check_name, column_name, failures and passed for each check, even on empty input.

    Row-level checks share a pass with the first uniqueness check. Each additional uniqueness check
    adds a pass.
    """
    row_checks = [check for check in checks if not isinstance(check, Unique)]
    first, *rest = [check for check in checks if isinstance(check, Unique)] or [None]
    results = [
        _run_single_pass(df, row_checks, first),
        *(_run_single_pass(df, [], check) for check in rest),
    ]
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def _run_single_pass(
    df: DataFrame, row_checks: Sequence[RowCheck], unique_check: Unique | None
) -> DataFrame:
    failures: dict[Check, Column] = {
        check: F.count_if(check.fails()) for check in row_checks
    }
    if unique_check:
        per_key_counts = [
            count.alias(f"_failed_{n}") for n, count in enumerate(failures.values())
        ]
        df = df.groupBy(*unique_check.columns).agg(
            F.count("*").alias("_rows"), *per_key_counts
        )
        failures = {check: F.sum(f"_failed_{n}") for n, check in enumerate(failures)}
        failures[unique_check] = F.count_if(F.col("_rows") > 1)
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            F.coalesce(count, F.lit(0)).alias("failures"),
        )
        for check, count in failures.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
