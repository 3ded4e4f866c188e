"""Compute each text's set of word shingles as 64-bit hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from pinglake.llm.words import concat_ranges, split_words, segment_sums, make_text_udf

# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, width: int, share: float = 1.0) -> Column:
    """Return the `size` and sorted `hashes` of a text's set of `width`-word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than `width` words
    has one shingle, and a text with no words has none. If `share` is below 1, only hashes in that
    fraction of the hash space are returned, but `size` still counts the full set.
    """
    compute = partial(
        _compute_shingle_sets, width=width, highest=min(int(share * 2**64), 2**64 - 1)
    )
    return make_text_udf(compute, "struct<size: bigint, hashes: array<bigint>>")(text)


def _compute_shingle_sets(texts: pa.Array, width: int, highest: int) -> pa.Array:
    words = split_words(texts, lower=True)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.tolist()), np.uint64
    )
    # Zero-pad each text so shingles never cross into the next one and short texts reach `width`.
    padded = np.insert(word_hashes[words.ids], np.repeat(words.bounds[1:], width), 0)
    counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
    starts = concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 31) * _HASH_MULTIPLIER + padded[starts + offset]

    bounds = np.append(0, np.cumsum(counts))
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[bounds[:-1][counts > 0]] = True
    is_sampled = is_first & (hashes <= highest)
    offsets = np.append(0, np.cumsum(segment_sums(is_sampled, bounds)))
    hash_lists = pa.ListArray.from_arrays(offsets, hashes[is_sampled].view(np.int64))
    return pa.StructArray.from_arrays(
        [segment_sums(is_first, bounds), hash_lists], ["size", "hashes"]
    )
