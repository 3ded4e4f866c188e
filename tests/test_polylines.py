"""Tests that polyline simplification uses bounded memory regardless of batch size."""

import tracemalloc

import numpy as np

from pinglake.operators.polylines import _simplify_in_chunks


def test_peak_memory_is_bounded_for_large_batches():
    polyline = np.stack([np.arange(700) * 30.0, np.sin(np.arange(700) / 60) * 900])
    points = np.tile(polyline, 1000)
    offsets = np.arange(1001) * 700
    tracemalloc.start()
    try:
        keep_mask = _simplify_in_chunks(points, offsets, 50)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        keep_mask, np.tile(_simplify_in_chunks(polyline, offsets[:2], 50), 1000)
    )
    assert peak_bytes < points.nbytes
