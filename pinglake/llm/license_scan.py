"""Detect license notices, including reworded ones, by diagonal voting.

The rolling hash of every word k-gram in the corpus is joined to its positions in the templates.
Each hit votes for its diagonal: its document position minus its template position. An inserted or
deleted word shifts later votes to a neighbouring diagonal, so nearby diagonals are merged and each
span is then verified by word-level edit distance. Only hits are shuffled, and no UDFs are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinglake.llm.license_texts import NOTICES, PHRASES
from pinglake.llm.rows import null_to_empty, row_key
from pinglake.operators.ordered import cumulative_window
from pinglake.session import materialize

# Templates are broadcast with one entry per word, so their total length is limited.
MAX_TEMPLATE_CHARS = 2_000_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Each distinct template word is encoded as one character so `levenshtein` counts word-level edits.
_WORD_SYMBOLS = "".join(map(chr, range(0x100, 0xD800)))
_UNKNOWN_WORD_SYMBOL = "?"


@dataclass(frozen=True)
class LicenseRules:
    """License templates as (label, text) pairs, and the thresholds for matching them."""

    # Every occurrence of a phrase is reported. For overlapping notices, only the best match is.
    phrases: Sequence[tuple[str, str]] = PHRASES
    notices: Sequence[tuple[str, str]] = NOTICES
    gram_words: int = 4
    # Phrases, and notices with fewer words than this, must match exactly.
    min_reworded_words: int = 10
    # Maximum gap in words between merged diagonals, capped at a third of the template length.
    max_shift: int = 8
    # Minimum fraction of a template's k-grams that must vote for a span, and minimum span score.
    min_votes: float = 0.2
    min_score: float = 0.75


def find_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Return `doc_id`, `n_words` of the full `text` and the sorted `licenses` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased.
    Each license has a zero-based `start` word offset, an exclusive `end`, a `label`, `is_phrase`
    and a `score`: 1 minus the normalized word-level edit distance to the template.

    Null and empty texts have no words and no licenses. Rows with duplicate or null IDs are each
    evaluated on their own text. Other columns are ignored.
    """
    templates = _build_templates(docs.sparkSession, rules)
    scanned = materialize(_find_ngram_hits(docs, templates, rules))
    hits = scanned.filter("template IS NOT NULL")
    spans = _resolve_overlapping_notices(
        _verified(_merge_diagonals(hits, templates), templates, rules)
    )
    span = F.struct("start", "end", "label", "is_phrase", "score")
    licenses = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("licenses")
    )
    return (
        scanned.filter("template IS NULL")
        .join(licenses, "key", "left")
        .select(
            "key.doc_id", "n_words", F.coalesce("licenses", F.array()).alias("licenses")
        )
    )


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _hash_ngrams(texts: DataFrame, widths: Sequence[int], first: int = 0) -> DataFrame:
    """Return one row per `position` in `words` and per `width`, with the n-gram hash as `gram`.

    Uses a cyclic polynomial over the word hashes (Cohen, "Recursive hashing functions for
    n-grams", 1997). Each word is hashed once. The closed form needs no state from the previous row.
    """

    def rotate_word_hash(offset: int, bits: int) -> Column:
        word_hash = F.get("hashes", F.col("position") + offset)
        return F.shiftleft(word_hash, bits).bitwiseOR(
            F.shiftrightunsigned(word_hash, 64 - bits)
        )

    def hash_ngram(width: int) -> Column:
        ngram_hash = F.lit(width).cast("bigint")
        for offset in range(width):
            ngram_hash = ngram_hash.bitwiseXOR(
                rotate_word_hash(offset, width - 1 - offset)
            )
        return F.struct(F.lit(width).alias("width"), ngram_hash.alias("gram"))

    hashed = texts.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    positions = F.explode(F.sequence(F.lit(first), F.size("words") - 1)).alias(
        "position"
    )
    ngrams = F.inline(F.array(*map(hash_ngram, widths)))
    return hashed.select("*", positions).select(*texts.columns, "position", ngrams)


def _build_templates(spark: SparkSession, rules: LicenseRules) -> DataFrame:
    entries = [*rules.phrases, *rules.notices]
    lengths = [len(text) for _, text in entries]
    if sum(lengths) > MAX_TEMPLATE_CHARS or max(lengths, default=0) > 2 * len(
        _WORD_SYMBOLS
    ):
        raise ValueError("the templates are too long; scan for them in several parts")
    rows = [
        (index, *entry, index < len(rules.phrases))
        for index, entry in enumerate(entries)
    ]
    n_words = F.size("words")
    vocabulary = F.array_distinct("words")
    is_exact = F.col("is_phrase") | (
        n_words < max(rules.min_reworded_words, rules.gram_words)
    )
    alphabet = F.lit(_WORD_SYMBOLS[: max(lengths, default=0)])
    symbols = F.transform(vocabulary, lambda _, i: F.substring(alphabet, i + 1, 1))
    max_shift = F.least(F.lit(rules.max_shift), F.floor(n_words / 3))
    return materialize(
        spark.createDataFrame(
            rows, "template int, label string, text string, is_phrase boolean"
        )
        .coalesce(1)
        .withColumn("words", _tokenize(F.col("text")))
        .filter(n_words > 0)
        .withColumn("letter_of", F.map_from_arrays(vocabulary, symbols))
        .withColumns({"spelling": _encode_words("words"), "is_exact": is_exact})
        .withColumn("max_shift", F.when(is_exact, 0).otherwise(max_shift))
    )


def _encode_words(words: Column | str) -> Column:
    symbols = F.transform(words, lambda word: F.try_element_at("letter_of", word))
    return F.array_join(symbols, "", _UNKNOWN_WORD_SYMBOL)


def _find_ngram_hits(
    docs: DataFrame, templates: DataFrame, rules: LicenseRules
) -> DataFrame:
    """Find document k-grams that occur in a template, with the words starting there as `context`.

    Also emits one sentinel row per document with a null template, so the corpus is read only once.
    """
    min_width = templates.agg(
        F.least(F.min(F.size("words")), F.lit(rules.gram_words))
    ).first()[0]
    widths = sorted({min_width, rules.gram_words})
    gram_width = F.when(F.size("words") < rules.gram_words, min_width).otherwise(
        rules.gram_words
    )
    # A k-gram repeated within its template would also vote for the wrong diagonals.
    is_unique = F.count("*").over(Window.partitionBy("template", "gram")) == 1
    template_ngrams = (
        _hash_ngrams(templates.select("template", "words"), widths)
        .filter(
            (F.col("width") == gram_width)
            & (F.col("position") + gram_width <= F.size("words"))
        )
        .withColumn("votes", is_unique | (F.col("position") == 0))
        .filter("votes")
        .select("gram", "template", F.col("position").alias("template_position"))
    )
    texts = docs.select(
        row_key().alias("key"), _tokenize(null_to_empty("text")).alias("words")
    )
    is_sentinel = (F.col("position") == -1) & (F.col("width") == min_width)
    context = F.slice(
        "words", F.col("position") + 1, 2 * rules.gram_words + rules.max_shift
    )
    return (
        _hash_ngrams(texts, widths, first=-1)
        .join(F.broadcast(template_ngrams), "gram", "left")
        .filter(F.col("template").isNotNull() | is_sentinel)
        .withColumn("context", F.when(F.col("position") >= 0, context))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .drop("words", "gram")
    )


def _merge_diagonals(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect sorted `hits` per document, template and band of neighbouring diagonals."""
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    hit = F.struct("position", "template_position", "width", "context")
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "max_shift"
    )
    return (
        hits.groupBy("key", "template", diagonal)
        .agg(F.collect_set(hit).alias("hits"))
        .join(F.broadcast(templates.select("template", "max_shift")), "template")
        .repartition("key")
        .withColumn("opens_band", is_new_band)
        .withColumn(
            "band", F.count_if("opens_band").over(cumulative_window(diagonal_window))
        )
        .groupBy("key", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _verified(bands: DataFrame, templates: DataFrame, rules: LicenseRules) -> DataFrame:
    """Keep bands with enough votes whose text, reconstructed from hits, matches the template."""
    n_words = F.size("words")
    first_hit = F.col("hits")[0]
    last_hit = F.element_at("hits", -1)

    def encode_segment(hit: Column, index: Column) -> Column:
        distance_to_next = F.get("hits", index + 1)["position"] - hit["position"]
        segment_length = F.coalesce(
            distance_to_next, n_words - hit["template_position"]
        )
        return F.rpad(
            _encode_words(hit["context"]), segment_length, F.lit(_UNKNOWN_WORD_SYMBOL)
        )

    score = 1 - F.col("edits") / F.greatest(n_words, F.length("found"))
    return (
        bands.join(F.broadcast(templates.drop("text")), "template")
        .filter(F.size("hits") >= rules.min_votes * (n_words - first_hit["width"] + 1))
        .withColumn("found", F.array_join(F.transform("hits", encode_segment), ""))
        .withColumn("edits", F.levenshtein("found", "spelling"))
        .filter(score >= F.when(F.col("is_exact"), 1).otherwise(rules.min_score))
        .select(
            "key",
            "label",
            "is_phrase",
            first_hit["position"].cast("bigint").alias("start"),
            (last_hit["position"] + last_hit["width"]).cast("bigint").alias("end"),
            score.alias("score"),
            (n_words - 2 * F.col("edits")).alias("fit"),
        )
    )


def _resolve_overlapping_notices(spans: DataFrame) -> DataFrame:
    """Keep all phrases and the best match from each group of overlapping notices."""
    span_window = Window.partitionBy("key", "is_phrase").orderBy(
        "start", "end", "label", "fit"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("key", "is_phrase", "run").orderBy(
        F.desc("fit"), "label", "start"
    )
    return (
        spans.withColumn("opens_run", F.col("start") >= prev_max_end)
        .withColumn("run", F.count_if("opens_run").over(span_window))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("is_phrase OR rank = 1")
    )
