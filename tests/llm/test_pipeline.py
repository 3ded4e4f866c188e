from collections import Counter

import corpus_pipeline
from pinglake.llm.tables import read_table
from pinglake.session import materialize
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    with_placeholder_columns,
    write_corpus,
)
from tests.support import values

ITEM = generate_text("item", 40)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [
    (n, f"{generate_text(n, 100)} {PASSAGE}", "en", f"src{10 * (n > 24)}")
    for n in range(30)
]
CLEAN_DOCS += [(30, generate_text("long", 100_000)), (None, generate_text("no id", 50))]
LOW_QUALITY_DOCS = [
    (40, None),
    (41, ""),
    (42, "too short"),
    (43, "buy it now " * 50),
    (None, None),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (50, CLEAN_DOCS[1][1]),
    (51, apply_random_edits(CLEAN_DOCS[2][1], 2, seed=1)),
]
CONTAMINATED_DOCS = [(60, f"{generate_text('own', 100)} {ITEM.upper()}")]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, ITEM), (2, None)])
    colliding_columns = [
        "row",
        "key",
        "kept",
        "size",
        "contaminated",
        "domain",
        "epoch",
        "is_first",
    ]
    docs = with_placeholder_columns(
        read_table(spark, data_dir, "documents"), colliding_columns
    )
    input_dtypes, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(values(docs, "doc_id"))

    assert id_counts["quality_rules"] == Counter(
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert id_counts["near_duplicates"] == Counter(
        row[0] for row in CLEAN_DOCS + CONTAMINATED_DOCS
    )
    assert id_counts["decontamination"] == Counter(row[0] for row in CLEAN_DOCS)
    assert id_counts["mixing"].keys() <= id_counts["decontamination"].keys()
    assert max(id_counts["mixing"].values()) == 2
    assert id_counts["sharding"] == id_counts["mixing"]
    assignment_columns = ("doc_id", "shard", "slot")
    assert values(
        corpus_pipeline.run_pipeline(spark, data_dir), *assignment_columns
    ) == values(docs, *assignment_columns)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    sharded_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path))
    assert sharded_df.count() == 0 and sharded_df.columns[-3:] == [
        "size",
        "shard",
        "slot",
    ]
