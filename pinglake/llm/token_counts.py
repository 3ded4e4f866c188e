"""Count tokens for a byte-level BPE vocabulary without materializing token ids.

Each pre-token starts as one symbol per byte, and every merge reduces its length by one. Each task
runs BPE only on the distinct chunks of its texts and sums their counts, so no shuffle is needed.
"""

import json
import re
import string
from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from pinglake.llm.rows import null_to_empty, pack_rows, unpack_rows
from pinglake.llm.words import (
    WHITE_SPACE,
    split_at_offsets,
    segment_sums,
    make_text_udf,
    to_utf8_buffer,
)

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Fast path: a matching chunk is a single pre-token, and only its space maps to a different symbol.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_SPACE_SYMBOL = "Ġ"

# Limits for the per-worker cache of token counts by chunk (about 80 MB when full).
_MAX_CACHED_CHUNKS = 650_000
_MAX_CACHED_CHUNK_BYTES = 64


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) for each full `text`.

    Counts match the `tokenizers` library for the same file, without added tokens or truncation.
    A special token that appears in the text counts as one token. Null or empty text has zero bytes
    and zero tokens. Duplicate rows are each counted. A word of n bytes takes O(n log n) time.
    """
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    n_tokens = token_count(docs.sparkSession, tokenizer_path, "text")
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    with_counts = pack_rows(docs, n_bytes=n_bytes, n_tokens=n_tokens)
    return unpack_rows(with_counts, "n_bytes", "n_tokens", over_limit)


def token_count(spark: SparkSession, tokenizer_path: str, text: Column | str) -> Column:
    """Return a token count column. Reads the tokenizer on the driver and broadcasts its merges."""
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    bpe_broadcast = spark.sparkContext.broadcast(
        _parse_tokenizer_definition(definition)
    )
    return make_text_udf(
        lambda texts: _count_tokens_per_text(texts, **bpe_broadcast.value), "bigint"
    )(text)


def count_bpe_tokens(pretoken: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after repeatedly merging the lowest-ranked pair, leftmost first.

    Symbols are stored in a linked list and candidate pairs in a min-heap. Stale heap entries,
    whose symbols have changed since they were pushed, are skipped when popped.
    """
    n_symbols, get_rank = len(pretoken), ranks.get
    symbols = [*pretoken, None]
    prev_index = [*range(-1, n_symbols)]
    next_index = [*range(1, n_symbols + 2)]
    initial_ranks = enumerate(map(get_rank, pairwise(pretoken)))
    heap = sorted([(rank, left) for left, rank in initial_ranks if rank is not None])
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if symbols[left] is None or get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        preceding = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        n_merges += 1
        if (rank := get_rank((symbols[preceding], merged))) is not None:
            heappush(heap, (rank, preceding))
        if (rank := get_rank((merged, symbols[following]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges


def _parse_tokenizer_definition(definition: dict) -> dict:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "tokens can be counted only for a plain byte-level BPE vocabulary"
        )
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return {
        "ranks": {tuple(pair): rank for rank, pair in enumerate(pairs)},
        "specials": sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        ),
        "remembered": {},
    }


def _count_tokens_per_text(
    texts: pa.Array, ranks: dict, specials: list[str], remembered: dict[bytes, int]
) -> pa.Array:
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, specials)) or "(?!)"
    ).split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: bytes) -> int:
        parts = split_on_special_tokens(chunk.decode(errors="replace"))
        total = len(parts) - 1
        for part in parts:
            if _PLAIN_WORD.fullmatch(part):
                total += count_bpe_tokens(part.replace(" ", _SPACE_SYMBOL), ranks)
            else:
                total += sum(
                    count_bpe_tokens(pretoken, ranks)
                    for pretoken, _ in pre_tokenize(part)
                )
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            remembered[chunk] = total
        return total

    if len(remembered) > _MAX_CACHED_CHUNKS:
        remembered.clear()
    data, text_offsets = to_utf8_buffer(texts)
    chunk_offsets = _find_chunk_boundaries(data, text_offsets, specials)
    chunks = split_at_offsets(data, chunk_offsets).dictionary_encode()
    counts = [
        remembered.get(chunk) or count_chunk_tokens(chunk)
        for chunk in chunks.dictionary.to_pylist()
    ]
    tokens_per_chunk = np.array(counts, np.int64)[chunks.indices.to_numpy()]
    return pa.array(
        segment_sums(tokens_per_chunk, np.searchsorted(chunk_offsets, text_offsets))
    )


def _find_chunk_boundaries(
    data: bytes, text_offsets: np.ndarray, specials: list[str]
) -> np.ndarray:
    """Return the byte offsets where a pre-token starts regardless of context.

    These are the start of a text, a space before a word, and a punctuation mark after a word.
    """

    def byte_mask(members: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(code in members for code in range(256))), bool
        )

    special_lead_bytes = b"".join(token.encode()[:1] for token in specials)
    punctuation = string.punctuation.encode().translate(
        None, "".join(specials).encode()
    )
    can_start_word = ~byte_mask(
        WHITE_SPACE + _UNICODE_SPACE_LEAD_BYTES + special_lead_bytes
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = byte_mask(b" ")[:-1] & can_start_word[1:]
    is_boundary[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(punctuation)[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
