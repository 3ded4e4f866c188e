"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input schema. Null texts fail the quality rules, duplicate rows are removed
along with near duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pinglake.llm.decontamination import drop_contaminated
from pinglake.llm.jaccard_join import drop_near_duplicates
from pinglake.llm.mixing import resample
from pinglake.llm.queries import SHARDS, TRAINING_RECIPE
from pinglake.llm.repetition import drop_low_quality
from pinglake.llm.sharding import assign_shards
from pinglake.llm.tables import read_table
from pinglake.session import intermediate_steps, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the min id per cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text appears verbatim in the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training recipe, emitting one row per draw."""
    return resample(docs, TRAINING_RECIPE)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's size, shard and slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with intermediate_steps(spark) as steps:
        docs = steps.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            previous_docs, docs = docs, steps.store(stage(spark, docs, sf_dir))
            steps.free(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))
