"""Find runs of consecutive rows (gaps and islands) for keys that may be too large for one task.

The same merge of adjacent rows is applied in two stages. The first merges rows into partial runs
within each time slice. Only a slice's first and last partial runs can belong to a longer run, so
only those are shuffled to one task per key for the second merge. The rest stay partitioned by
slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.functions.times import interval_seconds
from pinglake.operators.ordered import cumulative_window, time_slice
from pinglake.operators.rows import all_of


def earliest(name: str) -> Column:
    """Return the value in the run's first row, even if null. For use in `Runs.figures`."""
    return F.min_by(name, "started_at")


def latest(name: str) -> Column:
    """Return the value in the run's last row, even if null. For use in `Runs.figures`."""
    return F.max_by(name, "started_at")


@dataclass(frozen=True)
class Runs:
    """Maximal sequences of a key's time-ordered rows with equal values in the `constant` columns.

    Timestamps must be non-null and unique within a key.
    """

    key: str
    time: str
    constant: Sequence[str]
    # A longer gap between consecutive rows also ends a run.
    max_gap_seconds: int | None = None
    # Aggregate function per column. Each must be able to re-aggregate its own partial results.
    figures: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    # Coordinate columns, and a function returning the distance between two point structs.
    point: Sequence[str] = ()
    distance: Callable[[Column, Column], Column] | None = None

    def summarise(self, df: DataFrame, where: Column) -> DataFrame:
        """Return one row per run whose constant columns satisfy `where`.

        In addition to the `figures` aggregates, each run has `started_at`, `ended_at`, `rows`,
        its path `length`, and `next_at`, the timestamp of the key's next row.
        """
        partial_runs = self._pieces(df).filter(where | F.col("_part").isNull())
        return (
            self._merge(self._label(partial_runs)).filter(where).select(*self._columns)
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Return all runs as in `summarise`, adding `run_no`, a 1-based run number per key."""
        slice_window = Window.partitionBy(self.key, "_slice").orderBy("_piece")
        run_no = (
            F.first("_run").over(cumulative_window(slice_window)) + F.col("_piece") - 1
        )
        partial_runs = self._label(self._pieces(df)).withColumns(
            {"_run": run_no, "_part": F.lit(0)}
        )
        return self._merge(partial_runs).select(
            *self._columns, F.col("_run").alias("run_no")
        )

    @property
    def _columns(self) -> list[str]:
        run_columns = ["started_at", "ended_at", "rows", "length", "next_at"]
        return [self.key, *self.constant, *run_columns, *self.figures]

    def _pieces(self, df: DataFrame) -> DataFrame:
        """Return the partial runs within each `_slice`, numbered by `_piece`.

        `_part` is null for the first and last partial run of a slice.
        """
        timestamp = F.col(self.time)
        single_row_runs = df.withColumns(
            {
                "started_at": timestamp,
                "ended_at": timestamp,
                "rows": F.lit(1),
                "length": F.lit(0.0),
                "next_at": F.lit(None),
                "_part": time_slice(self.time),
                "_piece": F.lit(1),
                **{f"_last_{name}": F.col(name) for name in self.point},
            }
        )
        is_interior = (F.col("_piece") > 1) & F.col("next_at").isNotNull()
        return (
            self._merge(self._label(single_row_runs))
            .withColumnsRenamed({"_part": "_slice", "_run": "_piece"})
            .withColumn("_part", F.when(is_interior, F.col("_slice")))
        )

    def _label(self, partial_runs: DataFrame) -> DataFrame:
        """Assign `_run` numbers within each `_part`, also counting the partial runs outside it."""
        part_window = Window.partitionBy(self.key, "_part").orderBy("started_at")

        def lag(name: str) -> Column:
            return F.lag(name).over(part_window)

        gap = F.col("started_at") - lag("ended_at")
        max_gap = self.max_gap_seconds
        within_gap = (
            gap.isNotNull() if max_gap is None else gap <= interval_seconds(max_gap)
        )
        same_run = all_of(
            [within_gap, *(lag(c).eqNullSafe(F.col(c)) for c in self.constant)]
        )
        new_runs = (
            F.when(F.col("_piece") > 1, F.col("_piece") - 1)
            .when(same_run, 0)
            .otherwise(1)
        )
        next_at = F.coalesce("next_at", F.lead("started_at").over(part_window))
        column_updates = {"_new_runs": new_runs, "next_at": next_at}
        if self.distance:
            previous_point = F.struct(
                *[lag(f"_last_{name}").alias(name) for name in self.point]
            )
            distance = self.distance(previous_point, F.struct(*self.point))
            column_updates["length"] = F.col("length") + F.when(
                new_runs == 0, distance
            ).otherwise(0.0)
        run_no = F.sum("_new_runs").over(cumulative_window(part_window))
        return partial_runs.withColumns(column_updates).withColumn("_run", run_no)

    def _merge(self, labelled_df: DataFrame) -> DataFrame:
        aggregates = {
            "started_at": F.min,
            "ended_at": F.max,
            "rows": F.sum,
            "length": F.sum,
            "next_at": latest,
            **{name: earliest for name in self.point},
            **{f"_last_{name}": latest for name in self.point},
            **self.figures,
        }
        runs = labelled_df.groupBy(self.key, "_part", "_run", *self.constant)
        return runs.agg(
            *[aggregate(name).alias(name) for name, aggregate in aggregates.items()]
        )
