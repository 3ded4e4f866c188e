"""Distributed Douglas-Peucker simplification for polylines of any length."""

import sys
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.operators.rows import union_all
from pinglake.operators.skew import join_lookup
from pinglake.session import Steps, materialize, setting

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_TASK = 100_000

# Each row holds an entire span, so a row limit alone does not bound the Arrow batch size.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"

# Intermediate arrays use on the order of 100 bytes per point, so lines are simplified in chunks
# of roughly this many points.
_POINTS_PER_CHUNK = 20_000

_SPAN_KEYS = ["line", "span"]


def with_simplification_flag(
    points: DataFrame, tolerance: float, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Add a `kept` flag to (`line`, `point`) rows, true if simplification retains the point.

    A point is a struct with `x` and `y` that sorts in line order. Spans with more than
    `points_per_task` points are split at their farthest point by a distributed aggregation until
    each part fits in one task. The distributed and local code paths use the same arithmetic, so
    `points_per_task` does not affect the result.
    """
    with Steps(points.sparkSession) as steps, setting(
        points.sparkSession, *_BATCH_BYTES
    ):
        # A span is keyed by the point it shares with the previous span, or null for the first.
        first_span = F.struct(
            F.lit(None).cast(points.schema["point"].dataType).alias("after")
        )
        df, results = steps.store(points.withColumn("span", first_span)), []
        while True:
            endpoints = F.min("point").alias("start"), F.max("point").alias("end")
            large_spans = (
                df.groupBy(*_SPAN_KEYS)
                .count()
                .filter(F.col("count") > max(points_per_task, 2))
            )
            large_spans = steps.store(large_spans.drop("count"))
            num_large = large_spans.count()
            small_df = join_lookup(df, large_spans, _SPAN_KEYS, num_large, "left_anti")
            results.append(materialize(_simplify_spans_locally(small_df, tolerance)))
            if not num_large:
                break
            large_df = join_lookup(df, large_spans, _SPAN_KEYS, num_large, "left_semi")
            large_df = join_lookup(
                large_df,
                large_df.groupBy(*_SPAN_KEYS).agg(*endpoints),
                _SPAN_KEYS,
                num_large,
            )
            large_df = join_lookup(
                large_df,
                steps.store(_find_split_points(large_df, tolerance)),
                _SPAN_KEYS,
                num_large,
            )
            is_endpoint = (F.col("point") == F.col("start")) | (
                F.col("point") == F.col("end")
            )
            unsplit_df = large_df.filter("cut IS NULL").select(
                *_SPAN_KEYS, "point", is_endpoint.alias("kept")
            )
            results.append(materialize(unsplit_df))
            previous_df, df = df, steps.store(_split_spans(large_df))
            steps.free(previous_df)
    return union_all(results).filter("NOT point <=> span.after").drop("span")


def _find_split_points(spans: DataFrame, tolerance: float) -> DataFrame:
    """Return each span's farthest point (the first on ties), or null if it is within tolerance."""

    def clamp(value: Column) -> Column:
        return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))

    coords = [
        (F.col(f"{name}.x"), F.col(f"{name}.y")) for name in ("point", "start", "end")
    ]
    dist_sq = _squared_distance(
        *coords, lambda dot, length_sq: clamp(F.try_divide(dot, length_sq))
    )
    farthest = F.min(F.struct((-dist_sq).alias("negated"), "point"))
    split_point = F.when(-farthest["negated"] > tolerance**2, farthest["point"])
    return spans.groupBy(*_SPAN_KEYS).agg(split_point.alias("cut"))


def _split_spans(spans: DataFrame) -> DataFrame:
    """Assign the points of each split span to its two subspans; the split point goes in both."""
    point, split_point = F.col("point"), F.col("cut")
    subspans = F.when(point <= split_point, F.col("span")), F.when(
        point >= split_point, F.struct(split_point.alias("after"))
    )
    return spans.select(
        "line", "point", F.explode(F.array_compact(F.array(*subspans))).alias("span")
    )


def _simplify_spans_locally(df: DataFrame, tolerance: float) -> DataFrame:
    @F.arrow_udf("array<boolean>")
    def douglas_peucker(xs: pa.Array, ys: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(xs.value_lengths().to_numpy())])
        points = np.stack([xs.flatten().to_numpy(), ys.flatten().to_numpy()])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), _simplify_in_chunks(points, offsets, tolerance)
        )

    return (
        df.groupBy(*_SPAN_KEYS)
        .agg(F.sort_array(F.collect_list("point")).alias("point"))
        .withColumn("kept", douglas_peucker("point.x", "point.y"))
        .select(*_SPAN_KEYS, F.inline(F.arrays_zip("point", "kept")))
    )


def _simplify_in_chunks(
    points: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Compute the keep mask for the lines delimited by `offsets`, in chunks of whole lines."""
    _, chunk_starts = np.unique(offsets[:-1] // _POINTS_PER_CHUNK, return_index=True)
    keep_mask = np.zeros(offsets[-1], dtype=bool)
    for start, end in pairwise([*chunk_starts, len(offsets) - 1]):
        chunk = slice(offsets[start], offsets[end])
        keep_mask[chunk] = _douglas_peucker_mask(
            points[:, chunk], offsets[start : end + 1] - chunk.start, tolerance
        )
    return keep_mask


def _douglas_peucker_mask(
    points: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Compute the keep mask, splitting all pending spans at their farthest point per iteration."""

    def project(dot: np.ndarray, length_sq: np.ndarray) -> np.ndarray:
        return np.divide(
            dot, length_sq, out=np.zeros_like(dot), where=length_sq != 0
        ).clip(0, 1)

    keep_mask = np.zeros(offsets[-1], dtype=bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(anchors, pending)
        coords = [
            points[:, idx]
            for idx in (pending, anchors[span_ids - 1], anchors[span_ids])
        ]
        dist_sq = _squared_distance(*coords, project)
        max_dist_sq = np.zeros(len(anchors))
        np.maximum.at(max_dist_sq, span_ids, dist_sq)
        needs_split = max_dist_sq[span_ids] > tolerance**2
        candidates = np.flatnonzero(needs_split & (dist_sq == max_dist_sq[span_ids]))
        _, first_per_span = np.unique(span_ids[candidates], return_index=True)
        keep_mask[pending[candidates[first_per_span]]] = True
        pending = pending[needs_split & ~keep_mask[pending]]
    return keep_mask


def _squared_distance(point, start, end, project: Callable):
    """Return the squared point-to-segment distance, given (x, y) pairs of columns or arrays."""
    x = point[0] - start[0]
    y = point[1] - start[1]
    dx = end[0] - start[0]
    dy = end[1] - start[1]
    t = project(x * dx + y * dy, dx * dx + dy * dy)
    residual_x, residual_y = x - t * dx, y - t * dy
    return residual_x * residual_x + residual_y * residual_y
