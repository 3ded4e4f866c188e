"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share one of their first few
shingles (the prefix). Sets with the same size and prefix form a group. Groups are joined on their
prefixes and pruned by size and positional filters before their members are compared (Bouros, Ge
and Mamoulis, "Spatio-textual similarity joins", 2012).

Shingles are compared by 64-bit hashes. Candidates are never capped or sampled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.rows import pack_rows, row_hash, row_key, unpack_rows
from pinglake.llm.shingles import shingle_set
from pinglake.operators.graphs import connected_components
from pinglake.operators.rows import keep_first_per_key
from pinglake.operators.skew import salted_join, with_group_totals
from pinglake.session import Steps, intermediate_steps, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the minimum Jaccard similarity in `percent` for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def prefix_length(self, size: Column) -> Column:
        """Return one more than the number of a set's shingles that a matching set may lack."""
        return F.floor(size * (100 - self.percent) / 100) + 1

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_possible(self, posting: Column, other: Column) -> Column:
        """Apply the size and positional filters, assuming this is the first shared shingle."""
        max_overlap = F.least(posting["remaining"], other["remaining"])
        return self.is_reached(max_overlap, posting["size"], other["size"])


def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns `doc_id`, `n_shingles` and `component_id` (the component's smallest ID) per input row.

    Null texts and texts without words have no shingles and match nothing. Rows with duplicate or
    null IDs are each evaluated on their own text. `component_id` is null if all its IDs are null.

    Pairs that are already connected are not compared, so work grows linearly with the size of a
    near-duplicate cluster. Use `find_similar_pairs` to get the individual pairs.
    """
    return _find_components(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each component of `similarity_components`, unchanged.

    Rows with the same ID and text are deduplicated to one.
    """
    representatives = (
        _find_components(docs, similarity).filter("is_first").select("key")
    )
    rows = keep_first_per_key(pack_rows(docs, key=row_key()), ["key"], [row_hash()])
    return unpack_rows(rows.join(representatives, "key", "left_semi"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the mapping from documents to sets.

    The first DataFrame has one row per pair: each set's smallest ID (`doc_a` <= `doc_b`) and their
    `jaccard` similarity. The second has one row per input row: `doc_id`, the `representative_id`
    that identifies its set in the first, and `n_links`, the number of other rows it matches,
    including those with an identical set.
    """
    with intermediate_steps(docs.sparkSession) as steps:
        rows, sets, members = _prepare_shingle_sets(docs, similarity, steps)
        members = members.withColumn("side", F.col("group_id"))
        self_pairs = members.select(
            _cell_key().alias("cell"), _cell_key().alias("other_cell")
        ).distinct()
        candidates = _expand_cell_pairs(
            _find_candidate_cell_pairs(members, similarity, steps).union(self_pairs),
            members,
            steps,
        )
        edges = steps.store(_verified(candidates, members, similarity))
        symmetric_edges = edges.union(edges.select("b", "a", "jaccard"))
        dst_sets = sets.select(F.col("set_id").alias("b"), "first", "copies")
        neighbors = steps.store(salted_join(symmetric_edges, dst_sets, ["b"], by="a"))

        src_sets = sets.select(F.col("set_id").alias("a"), F.col("first").alias("own"))
        pairs = salted_join(neighbors, src_sets, ["a"], by="b").filter("own < first")
        pairs = pairs.selectExpr(
            "own.key.doc_id AS doc_a", "first.key.doc_id AS doc_b", "jaccard"
        )
        neighbor_counts = neighbors.groupBy(F.col("a").alias("set_id")).agg(
            F.sum("copies").alias("others")
        )
        sets_with_counts = sets.drop("size", "hashes").join(
            neighbor_counts, "set_id", "left"
        )
        membership = _join_set_results(rows, sets_with_counts).selectExpr(
            "key.doc_id",
            "coalesce(first.key.doc_id, key.doc_id) AS representative_id",
            "coalesce(copies - 1, 0) + coalesce(others, 0) AS n_links",
        )
        return materialize(pairs), materialize(membership)


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with intermediate_steps(docs.sparkSession) as steps:
        rows, sets, members = _prepare_shingle_sets(docs, similarity, steps)

        def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
            labels = connected_components(edges.select("a", "b")).toDF("set_id", "side")
            component = F.coalesce("side", "set_id")
            return steps.store(
                nodes.join(labels, "set_id", "left").withColumn("side", component)
            )

        # Comparing each set with a few hubs connects most near-duplicates. Then verify every
        # candidate pair that spans two of these partial components, which makes the result exact.
        edges = steps.store(
            _verified(_find_hub_pairs(members, similarity, steps), members, similarity)
        )
        labelled_members = assign_components(members.drop("shared"), edges)
        candidates = _expand_cell_pairs(
            _find_candidate_cell_pairs(labelled_members, similarity, steps),
            labelled_members,
            steps,
        )
        edges = edges.union(_verified(candidates, members, similarity))
        labelled_sets = assign_components(sets.drop("hashes"), edges)

        representatives = labelled_sets.groupBy("side").agg(
            F.min("first")["key"].alias("leader")
        )
        set_results = salted_join(
            labelled_sets.select("digest", "side"),
            representatives,
            ["side"],
            by="digest",
        )
        representative = F.coalesce("leader", "key")
        return materialize(
            _join_set_results(rows, set_results).select(
                "key",
                F.col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                (representative == F.col("key")).alias("is_first"),
            )
        )


def _join_set_results(rows: DataFrame, set_results: DataFrame) -> DataFrame:
    """Join per-set results to each row's key and size. Rows without a digest get nulls."""
    rows = rows.drop("hashes")
    joined = salted_join(
        rows.filter("digest IS NOT NULL"), set_results, ["digest"], by="key"
    )
    return joined.unionByName(rows.filter("digest IS NULL"), allowMissingColumns=True)


def _prepare_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, the distinct shingle sets of candidate rows, and the grouped sets."""
    docs = docs.select("doc_id", "text")
    isolated_docs = steps.store(_find_isolated_docs(docs, similarity)).hint(
        "shuffle_hash"
    )
    full_set = shingle_set(
        F.when(F.col("size").isNull(), F.col("text")), similarity.width
    )
    digest_parts = [
        F.xxhash64(F.lit(part), "set.hashes").alias(part) for part in ("high", "low")
    ]
    rows = steps.store(
        docs.join(isolated_docs, "doc_id", "left")
        .withColumn("set", full_set)
        .select(
            row_key().alias("key"),
            F.coalesce("size", "set.size").alias("size"),
            F.when(F.col("set.size") > 0, F.struct(*digest_parts)).alias("digest"),
            "set.hashes",
        )
    )
    null_ids_last = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    sets = steps.store(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            F.min(null_ids_last).alias("first"),
            F.count("*").alias("copies"),
            F.first("hashes").alias("hashes"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    return rows, sets, steps.store(_group_shingle_sets(sets, similarity, steps))


def _find_isolated_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ID and set size of documents with a full prefix of shingles unique to them.

    These documents cannot match any other. Counting only the shingles in one hash range, about
    twice the prefix length, proves this for most documents. The rest go through the full join.
    """
    sampled_set = shingle_set(
        "text", similarity.width, share=2 * (101 - similarity.percent) / 100
    )
    unique_counts = (
        docs.select("doc_id", sampled_set.alias("set"))
        .select("doc_id", "set.size", F.explode("set.hashes").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("rows"),
            *[F.min(name).alias(name) for name in ("doc_id", "size")]
        )
        .filter("rows = 1")
        .groupBy("doc_id", "size")
        .count()
    )
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1")
    isolated_docs = unique_counts.filter(
        F.col("count") >= similarity.prefix_length(F.col("size"))
    )
    return isolated_docs.join(unique_ids, "doc_id", "left_semi").drop("count")


def _group_shingle_sets(
    sets: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> DataFrame:
    """Compute each set's `shared` shingles by ascending frequency, its `prefix` and its group.

    Shingles unique to one set sort first and match nothing. They are omitted, so near-duplicates
    that differ only in such shingles fall into the same group.
    """
    shingles = sets.select("set_id", "size", F.explode("hashes").alias("shingle"))
    frequency = F.count("*").alias("frequency")
    shared_shingles = with_group_totals(
        shingles, ["shingle"], [frequency], min_rows=2, store=steps.store
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    size = F.col("size")
    shared_prefix_length = similarity.prefix_length(size) - (size - F.col("n_shared"))
    return (
        shared_shingles.groupBy("set_id", "size")
        .agg(
            sorted_shingles.alias("shared"),
            F.count("*").alias("n_shared"),
            (F.sum("frequency") / size).alias("typicality"),
        )
        .filter(shared_prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, shared_prefix_length.cast("int")))
        .withColumn("group_id", F.xxhash64("size", "prefix"))
    )


def _build_prefix_postings(members: DataFrame, cell: Column) -> DataFrame:
    """Build one posting per cell and prefix `shingle`, with the count `remaining` from there."""
    return (
        members.groupBy(cell.alias("cell"), "size", "prefix")
        .agg(
            F.max(F.struct("typicality", "set_id")).alias("leader"),
            F.max("n_shared").alias("n"),
        )
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .withColumn("remaining", F.col("n") - F.col("position"))
        .select(
            "shingle", F.struct("leader", "cell", "size", "remaining").alias("posting")
        )
    )


def _find_hub_pairs(
    members: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> DataFrame:
    """Pair each set `a` with the hub `b` (highest `typicality`) of each of its prefix shingles."""
    postings = _build_prefix_postings(members, F.col("group_id"))
    hub = F.max("posting").alias("hub")
    group_pairs = (
        with_group_totals(postings, ["shingle"], [hub], store=steps.store)
        .filter(similarity.is_possible(F.col("posting"), F.col("hub")))
        .selectExpr("posting.cell AS group_id", "hub.leader.set_id AS b")
        .distinct()
    )
    sets = members.selectExpr("set_id AS a", "group_id")
    pairs = salted_join(sets, group_pairs, ["group_id"], by="a")
    return steps.store(pairs.select("a", "b").filter("a <> b"))


def _cell_key() -> Column:
    """Return the key of a cell: the members of one group within one component (`side`)."""
    return F.struct("side", "group_id")


def _find_candidate_cell_pairs(
    members: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> DataFrame:
    """Find cell pairs with different `side` that share a prefix shingle and pass the filters.

    In the smaller of two matching sets, the first shared shingle comes early enough to pass the
    filters against a set of equal size, so only those postings are indexed. Each posting is first
    checked against the best-case bounds of every other `side`.
    """
    posting, other = F.col("posting"), F.col("other")
    postings = steps.store(_build_prefix_postings(members, _cell_key()))
    index = postings.filter(similarity.is_possible(posting, posting)).select(
        "shingle", posting.alias("other"), posting["cell"]["side"].alias("side")
    )
    bounds = F.struct(
        F.min("other.size").alias("size"), F.max("other.remaining").alias("remaining")
    )
    component_bounds = index.groupBy("shingle", "side").agg(bounds.alias("other"))
    is_candidate = (other["size"] <= posting["size"]) & similarity.is_possible(
        posting, other
    )
    probes = salted_join(postings, component_bounds, ["shingle"], by="posting")
    probes = steps.store(
        probes.filter(is_candidate).filter("side <> posting.cell.side").drop("other")
    )
    pairs = salted_join(probes, index, ["shingle", "side"], by="posting").filter(
        is_candidate
    )
    return pairs.selectExpr(
        "posting.cell AS cell", "other.cell AS other_cell"
    ).distinct()


def _expand_cell_pairs(
    cell_pairs: DataFrame, members: DataFrame, steps: Steps
) -> DataFrame:
    """Expand cell pairs into distinct pairs of their member sets, with `a` < `b`."""
    sets = members.select("set_id", _cell_key())
    left_expanded = salted_join(sets.toDF("a", "cell"), cell_pairs, ["cell"], by="a")
    pairs = salted_join(
        sets.toDF("b", "other_cell"), left_expanded, ["other_cell"], by="b"
    )
    ordered_pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return steps.store(ordered_pairs.filter("a < b").distinct())


def _verified(
    pairs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the set pairs (`a`, `b`) that meet the threshold, with their `jaccard` similarity."""
    sets = members.select("set_id", F.struct("size", "shared"))
    pairs = pairs.withColumn("pair", F.struct("a", "b"))
    left = salted_join(pairs.drop("b"), sets.toDF("a", "one"), ["a"], by="pair")
    right = salted_join(pairs.drop("a"), sets.toDF("b", "other"), ["b"], by="pair")
    overlap = F.size(F.array_intersect("one.shared", "other.shared")).cast("bigint")
    size = F.col("one.size")
    other_size = F.col("other.size")
    matches = left.join(right, "pair").filter(
        similarity.is_reached(overlap, size, other_size)
    )
    return matches.select(
        "a", "b", (overlap / (size + other_size - overlap)).alias("jaccard")
    )
