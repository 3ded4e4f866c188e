"""Tokenize a batch of texts into dictionary-encoded words, directly on its Arrow buffers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays use a few dozen bytes per byte of text, so each slice needs tens of megabytes.
SLICE_BYTES = 2_000_000

_SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Word ids for a batch of texts. The words of text i are `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def terminated(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids with a unique sentinel after each text, and the adjusted text offsets."""
        sentinels = len(self.vocabulary) + np.arange(len(self.bounds) - 1)
        return np.insert(self.ids, self.bounds[1:], sentinels), self.bounds + np.arange(
            len(self.bounds)
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one contiguous byte buffer, with the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the byte slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts into words on ASCII separators. `lower` only lowercases A to Z."""
    data, text_offsets = to_utf8_buffer(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    data = data.translate(table.lower() if lower else table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[boundaries[:-1]])
    words = split_at_offsets(data, boundaries).take(word_indices).dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        ids, words.dictionary, np.searchsorted(boundaries[word_indices], text_offsets)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets."""
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive batches, each no larger than `limit` plus its last item."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to whole texts in batches of about `slice_bytes`."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        sizes = np.diff(to_utf8_buffer(texts)[1])
        return pa.concat_arrays(
            [func(texts[batch]) for batch in iter_batch_slices(sizes, slice_bytes)]
        )

    return F.arrow_udf(apply_in_batches, return_type)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return make_text_udf(lambda texts: pa.array(split_words(texts).counts()), "bigint")(
        text
    )


def covered_word_count(spans: Column) -> Column:
    """Return the size of the union of (`start`, `length`) spans, which must be sorted."""

    def make_state(total: Column, end: Column) -> Column:
        return F.struct(total.alias("total"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        return make_state(
            acc["total"] + end - F.greatest(acc["end"], span["start"]), end
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, make_state(zero, zero), merge_span, lambda acc: acc["total"]
    )
