"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards of a few megabytes and builds a suffix array over each
shard's words. The suffixes of the benchmark items are binary-searched in every shard, so the
training text is not shuffled and a passage shared by many documents does not create a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.rows import null_to_empty, pack_rows, row_key, unpack_rows
from pinglake.llm.suffix_arrays import (
    common_prefix_lengths,
    search_suffix_array,
    build_suffix_array,
)
from pinglake.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    covered_word_count,
    concat_ranges,
    iter_batch_slices,
    split_words,
    make_text_udf,
)
from pinglake.operators.rows import union_all
from pinglake.session import materialize

_MATCHES_SCHEMA = """struct<n_words: bigint, matches: array<
    struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>>"""

# Window occurrences are processed in batches to bound memory use on highly repetitive text.
_OCCURRENCES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds, plus shard and block sizes that do not affect the results."""

    # Minimum match length in words. Shorter benchmark items must match in full.
    window: int = 13
    # A document is contaminated if matches cover at least this percentage of its words.
    min_hit_percent: int = 5
    shard_bytes: int = 4_000_000
    # Larger benchmarks are split into blocks of about this size, with one corpus scan per block.
    block_bytes: int = 16_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate documents with their verbatim overlap with benchmark items.

    Expects `doc_id` and `text` in `docs`, and `item_id` and `text` in `benchmark`. Words are runs
    of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased. Adds these columns:

    - `matches`: sorted maximal matches (not extendable on either side), each with a `start` word
      offset, `length`, `item_id` as a string and `item_start`.
    - `longest_match`: length of the longest match, or 0 if there is none.
    - `n_words`, `n_hit`: total word count and number of words covered by a match.
    - `item_ids`: sorted IDs of the matched items.
    - `contaminated`: whether the document meets the threshold in `rule`.

    Null and empty texts have no words and match nothing. Duplicate items count once. Items with a
    null ID count toward `n_hit` but are omitted from `item_ids`. Duplicate documents each get the
    same result.
    """
    columns = (
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "longest_match",
        "matches",
    )
    return unpack_rows(_with_contamination(docs, benchmark, rule), *columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    return unpack_rows(
        _with_contamination(docs, benchmark, rule).filter("NOT contaminated")
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = ceil((total_bytes or 1) / rule.block_bytes)

    def broadcast_block(block_id: int) -> Broadcast:
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in table.columns)
        return docs.sparkSession.sparkContext.broadcast((ids, *_tokenize(texts)))

    def materialize_matches(block_id: int) -> DataFrame:
        block = broadcast_block(block_id)
        match = F.explode(_search_benchmark_block(block, rule)["matches"])
        block_matches = materialize(
            docs.select(row_key().alias("key"), match.alias("match"))
        )
        block.destroy()
        return block_matches

    rows = pack_rows(
        docs, key=row_key(), found=_search_benchmark_block(broadcast_block(0), rule)
    )
    matches = F.col("found.matches")
    if n_blocks > 1:
        extra_matches = union_all(map(materialize_matches, range(1, n_blocks))).groupBy(
            "key"
        )
        rows = rows.join(
            extra_matches.agg(F.collect_set("match").alias("more")), "key", "left"
        )
        matches = F.coalesce(F.concat(matches, "more"), matches)

    n_words = F.col("found.n_words")
    n_hit = covered_word_count(F.col("matches"))
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return rows.withColumn("matches", F.sort_array(matches)).withColumns(
        {
            "n_words": n_words,
            "n_hit": n_hit,
            "item_ids": F.sort_array(item_ids),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= rule.min_hit_percent * n_words),
            "longest_match": F.coalesce(F.array_max("matches.length"), F.lit(0)),
        }
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _search_benchmark_block(block: Broadcast, rule: ContaminationRule) -> Column:
    def search_shard(texts: pa.Array) -> pa.Array:
        (item_ids, *items), shard = block.value, _tokenize(texts)
        results = np.hstack(
            list(_find_maximal_matches(shard, TokenizedTexts(*items), rule.window))
        )
        doc_idx, start, length, item_idx, item_start = results.take(
            np.argsort(results[0]), axis=1
        )
        matches = pa.StructArray.from_arrays(
            [start, length, item_ids.take(item_idx), item_start],
            ["start", "length", "item_id", "item_start"],
        )
        per_doc = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)), matches
        )
        return pa.StructArray.from_arrays(
            [shard.counts(), per_doc], ["n_words", "matches"]
        )

    return make_text_udf(search_shard, _MATCHES_SCHEMA, rule.shard_bytes)("text")


def _find_maximal_matches(
    shard: TokenizedTexts, items: TokenizedTexts, window: int
) -> Iterator[np.ndarray]:
    """Yield batches of maximal matches as arrays of shape (5, n_matches).

    The rows are document index, offset in the document, length, item index and offset in the item.
    """
    train, doc_bounds = shard.terminated()
    suffix_array = build_suffix_array(train)
    test, item_bounds = items.terminated()
    # Encode items with the shard's word IDs. Terminators and unknown words never match.
    word_ids = pc.index_in(items.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    test = np.append(word_ids, -1).take(test, mode="clip")

    # For each item suffix long enough to match, find the suffix array range that shares its prefix.
    min_len = np.minimum(items.counts(), window)
    n_suffixes = (items.counts() - min_len + 1) * (min_len > 0)
    suffixes = concat_ranges(item_bounds[:-1], n_suffixes)
    min_len = np.repeat(min_len, n_suffixes)
    low = search_suffix_array(train, suffix_array, test, suffixes, min_len)
    has_match = (
        common_prefix_lengths(
            train, suffix_array.take(low, mode="clip"), test, suffixes, window
        )
        >= min_len
    )
    suffixes = suffixes[has_match]
    min_len = min_len[has_match]
    low = low[has_match]
    counts = (
        search_suffix_array(
            train, suffix_array, test, suffixes, min_len, after_matches=True
        )
        - low
    )

    for batch in iter_batch_slices(counts, _OCCURRENCES_PER_BATCH):
        train_pos = suffix_array[concat_ranges(low[batch], counts[batch])]
        test_pos = np.repeat(suffixes[batch], counts[batch])
        is_left_maximal = train[train_pos - 1] != test[test_pos - 1]
        train_pos = train_pos[is_left_maximal]
        test_pos = test_pos[is_left_maximal]
        doc_idx = np.searchsorted(doc_bounds, train_pos, "right") - 1
        item_idx = np.searchsorted(item_bounds, test_pos, "right") - 1
        length = common_prefix_lengths(train, train_pos, test, test_pos)
        yield np.stack(
            [
                doc_idx,
                train_pos - doc_bounds[doc_idx],
                length,
                item_idx,
                test_pos - item_bounds[item_idx],
            ]
        )
