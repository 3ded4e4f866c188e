"""Queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.llm.decontamination import find_contamination
from pinglake.llm.jaccard_join import SimilarityConfig, similarity_components
from pinglake.llm.license_scan import find_licenses
from pinglake.llm.mixing import MixtureRecipe, mix_documents
from pinglake.llm.repetition import judge_quality
from pinglake.llm.rows import null_to_empty
from pinglake.llm.secret_scan import BASE_RULES, find_secrets
from pinglake.llm.sharding import assign_shards
from pinglake.llm.tables import read_table, get_tokenizer_path
from pinglake.llm.token_counts import count_tokens
from pinglake.llm.wrappers import extract_main_text

SHARDS = 40

# Source numbers for each domain. Documents have no domain column, so the recipe defines it.
_DOMAINS = {"web": range(10), "news": range(10, 15), "books": range(15, 20)}
TRAINING_RECIPE = MixtureRecipe(
    domain_of_source={
        f"src{n}": domain for domain, sources in _DOMAINS.items() for n in sources
    },
    domain_weights={"web": 55, "news": 25, "books": 20, "other": 5},
    language_weights={"en": 50, "de": 18, "fr": 17, "es": 15},
    source_weights={"src0": 5},
    max_epochs=2,
    seed=2024,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draw of the training recipe with its document, leaf, epoch and token counts."""
    return mix_documents(
        read_table(spark, data_dir, "documents"), TRAINING_RECIPE
    ).drop("text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it is kept."""
    return judge_quality(_read_texts(spark, data_dir)).drop("text", "repeats")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(_read_texts(spark, data_dir), get_tokenizer_path()).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact word overlap with benchmark items and a contamination flag."""
    overlap = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    return assign_shards(_read_texts(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Size-balanced sharding does not guarantee stable assignments when a shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).drop("html")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    return similarity_components(
        _read_texts(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a hash of base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, detected labels and highest score."""
    phrases = F.filter("licenses", lambda match: match["is_phrase"])

    def format_labels(licenses: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(licenses["label"])), ",")

    return find_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
