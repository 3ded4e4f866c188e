"""Quality filters that reject short or repetitive documents.

Repeats are detected with a suffix array over each document's words. Documents are evaluated within
their input partitions, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.rows import null_to_empty, pack_rows, unpack_rows
from pinglake.llm.suffix_arrays import build_lcp_array, build_suffix_array
from pinglake.llm.words import covered_word_count, split_words, make_text_udf

_REPEATS_SCHEMA = (
    "struct<n_words: bigint, repeats: array<struct<start: bigint, length: bigint>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. Lengths are in words."""

    # Base rules: a minimum word count and a maximum percentage of words in duplicate n-grams.
    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    # Maximal-repeat rules, which also catch short repeated phrases and single duplicated blocks.
    min_repeat: int = 5
    max_covered_percent: int = 50
    max_repeat: int = 200


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full `text`, split on ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols` (any of `#*$%&|<>`) and `n_dup_lines` are simple counts.
    - `n_repeat_words` counts words in duplicate n-grams of `rules.window` words, including the
      first occurrence.
    - `repeats` lists the outermost occurrences of maximal repeats as word offset and length.
      `covered_fraction` is the fraction of words they cover, and `longest_repeat` is their maximum
      length. Occurrences may overlap.
    - `base_failed` is true if any base rule fails, and `kept` is true if all rules pass.

    Null or empty texts get metrics of 0 and fail. Rows are evaluated independently, including
    duplicates, and memory usage grows only with the longest text.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    repeat_cols = ("covered_fraction", "longest_repeat", "repeats")
    return unpack_rows(
        _apply_quality_rules(docs, rules),
        *count_cols,
        "base_failed",
        "kept",
        *repeat_cols
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_quality`, unchanged."""
    return unpack_rows(_apply_quality_rules(docs, rules).filter("kept"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    find_repeats = partial(
        _find_maximal_repeats, min_length=min(rules.window, rules.min_repeat)
    )

    def filter_repeats(min_length: int) -> Column:
        return F.filter("found.repeats", lambda repeat: repeat["length"] >= min_length)

    n_words = F.col("found.n_words")
    repeats = filter_repeats(rules.min_repeat)
    n_repeat_words = covered_word_count(filter_repeats(rules.window))
    n_covered = covered_word_count(repeats)
    longest_repeat = F.coalesce(F.array_max(repeats["length"]), F.lit(0))
    exceeds_window_limit = 100 * n_repeat_words > rules.max_window_percent * n_words
    base_failed = (n_words < rules.min_words) | exceeds_window_limit
    exceeds_coverage_limit = 100 * n_covered > rules.max_covered_percent * n_words
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, "")).cast("bigint")

    packed = pack_rows(
        docs,
        text=null_to_empty("text"),
        found=make_text_udf(find_repeats, _REPEATS_SCHEMA)("text"),
    )
    return packed.withColumns(
        {
            "n_words": n_words,
            "word_chars": count_chars_excluding(r"\s+"),
            "n_symbols": count_chars_excluding("[^#*$%&|<>]+"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "bigint"
            ),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~(
                base_failed
                | exceeds_coverage_limit
                | (longest_repeat > rules.max_repeat)
            ),
            "covered_fraction": n_covered / F.greatest(n_words, F.lit(1)),
            "longest_repeat": longest_repeat,
            "repeats": repeats,
        }
    )


def _find_maximal_repeats(texts: pa.Array, min_length: int) -> pa.Array:
    words = split_words(texts)
    symbols, bounds = words.terminated()
    # Give each text a disjoint symbol range so one sort yields all suffix arrays, concatenated.
    text_ids = np.repeat(np.arange(len(texts)), np.diff(bounds))
    symbols += text_ids * (len(words.vocabulary) + len(texts))
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)

    # A suffix's innermost LCP interval gives the longest repeat starting at that position. It
    # cannot be extended right, and is maximal unless the repeat one word earlier contains it.
    lengths = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((lengths >= min_length) & (lengths >= np.roll(lengths, 1)))

    fields = [starts - bounds[text_ids[starts]], lengths[starts]]
    repeats = pa.StructArray.from_arrays(fields, ["start", "length"])
    repeats_per_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, bounds), repeats
    )
    return pa.StructArray.from_arrays(
        [words.counts(), repeats_per_text], ["n_words", "repeats"]
    )
