"""Extract the main text of web pages using wrapper induction.

Each host gets a prototype: the DOM tree of a page with the host's most common layout. Aligning the
host's pages with the prototype assigns each text block to a slot. Per-slot text frequencies across
the host then identify the constant text (the template) and locate the variable content.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pinglake.llm.dom import PROSE_TAGS, Node, align_trees, parse_page
from pinglake.llm.rows import pack_rows, unpack_rows
from pinglake.operators.skew import salted_join
from pinglake.session import intermediate_steps, materialize

# Per-host lookup tables are broadcast up to this size; larger ones use a salted join.
BROADCAST_BYTES = 32_000_000

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_OUTLINE_TYPE = pa.struct(
    {"content": pa.binary(), "layout": pa.binary(), "tree": pa.string()}
)
_BLOCKS_TYPE = pa.list_(
    pa.struct({"slot": pa.int64(), "digest": pa.int64(), "weight": pa.int64()})
)

# Number of slots a prototype keeps at each end of a run of similar siblings, and at each end of a
# node's children overall. Text in the dropped nodes is attributed to the parent's slot.
_RUN_ENDS = 3
_CHILD_ENDS = 64


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for detecting template text and locating the main content node."""

    # Text is constant if this fraction of a host's distinct pages (at least two) has it in a slot.
    constant_share: float = 0.8
    # Minimum pages to strip template text in an <article>; fewer may be versions of one article.
    pages_within_article: int = 5
    # Minimum fraction of a node's variable text that a child needs to be treated as the content.
    content_share: float = 0.6


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    wrappers: DataFrame | None = None,
) -> DataFrame:
    """Add the main `text` and its `n_chars` to pages (`url`, `html`).

    The text comes from the blocks under the content node, excluding template text and elements
    marked up as boilerplate. Character references are decoded, and whitespace within and between
    blocks is collapsed to one space. By default, `wrappers` are induced from the same pages.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. A
    page with no host, or the only page of its host, has no template; its content node is located
    from its own text. Duplicate pages count once towards a template, but each gets the text.
    """

    @F.arrow_udf("string")
    def extract_text(html_docs: pa.Array, encoded: pa.Array) -> pa.Array:
        decode_cached = lru_cache(1000)(_decode_wrapper)
        texts = (
            _extract_main_text(
                html.as_py() or "", *decode_cached(wrapper.as_py()), rule
            )
            for html, wrapper in zip(html_docs, encoded)
        )
        return pa.array(texts, pa.string(), size=len(html_docs))

    wrappers = induce_wrappers(pages, rule) if wrappers is None else wrappers
    rows = pack_rows(pages, host=_extract_host(), spread=F.xxhash64("url", "html"))
    rows = _with_host_entry(rows, wrappers, by="spread")
    rows = rows.withColumn("text", extract_text("row.html", "wrapper"))
    return unpack_rows(rows, "text", F.length("text").cast("bigint").alias("n_chars"))


def induce_wrappers(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Build a JSON `wrapper` per `host` with its prototype and each slot's constants and weight."""

    @F.arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def build_outlines(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            [_build_outline(html.as_py()) for html in html_docs], _OUTLINE_TYPE
        )

    @F.arrow_udf("string")
    def build_prototypes(trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                json.dumps(_truncate_long_runs(_decode_tree(tree.as_py())))
                for tree in trees
            ]
        )

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def align_blocks(trees: pa.Array, prototypes: pa.Array) -> pa.Array:
        decode_cached = lru_cache(1000)(_decode_tree)
        page_blocks = []
        for tree, prototype in zip(map(_decode_tree, trees.to_pylist()), prototypes):
            blocks = _iter_block_slots(
                tree, align_trees(tree, decode_cached(prototype.as_py()))
            )
            page_blocks.append(
                sorted({(slot, block.digest, block.weight) for block, slot in blocks})
            )
        return pa.array(page_blocks, _BLOCKS_TYPE)

    with intermediate_steps(pages.sparkSession) as steps:
        outlines = steps.store(
            pages.select(_extract_host().alias("host"), "html")
            .where("host <> '' AND html <> ''")
            .select("host", build_outlines("html").alias("outline"))
            .groupBy("host", "outline.content")
            .agg(F.min("outline").alias("outline"))
            .select("host", "outline.*")
        )
        most_common_tree = F.max(F.struct("pages", F.length("tree"), "tree"))["tree"]
        prototypes = steps.store(
            outlines.groupBy("host", "layout")
            .agg(F.count("*").alias("pages"), F.min_by("tree", "content").alias("tree"))
            .groupBy("host")
            .agg(F.sum("pages").alias("pages"), most_common_tree.alias("tree"))
            .select("host", "pages", build_prototypes("tree").alias("prototype"))
        )
        is_constant = F.col("seen") >= F.greatest(
            F.lit(2), rule.constant_share * F.col("pages")
        )
        variable_weight = F.sum(
            F.when(is_constant, 0).otherwise(F.col("weight"))
        ) / F.col("pages")
        constants = F.sort_array(F.collect_list(F.when(is_constant, F.col("digest"))))
        slots = (
            _with_host_entry(outlines, prototypes, by="content")
            .select("host", "pages", F.inline(align_blocks("tree", "prototype")))
            # Count each distinct text's weight once, so that rotating notices contribute little.
            .groupBy("host", "pages", "slot", "digest")
            .agg(F.count("*").alias("seen"), F.max("weight").alias("weight"))
            .groupBy("host", "pages", "slot")
            .agg(variable_weight.alias("varying"), constants.alias("constants"))
            .groupBy("host")
            .agg(
                F.collect_list(F.struct("slot", "varying", "constants")).alias("slots")
            )
        )
        wrapper = F.to_json(
            F.struct("pages", "prototype", F.sort_array("slots").alias("slots"))
        )
        return materialize(
            prototypes.join(slots, "host").select("host", wrapper.alias("wrapper"))
        )


def _extract_host() -> Column:
    return F.regexp_extract(F.lower(F.trim("url")), _HOST, 1)


def _with_host_entry(rows: DataFrame, lookup: DataFrame, by: str) -> DataFrame:
    size_bytes = lookup.agg(
        F.sum(F.octet_length(F.concat_ws(" ", *lookup.columns)))
    ).first()[0]
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), "host", "left")
    return salted_join(rows, lookup, ["host"], by, "left")


def _build_outline(html: str) -> tuple[bytes, bytes, str]:
    """Return a page's content hash, layout hash and JSON-serialized tree."""
    tree, texts = parse_page(html)
    layout = {
        (node.tag, node.label, *_get_child_signatures(node))
        for node in tree.walk()
        if node.children
    }
    content_hash = xxhash.xxh3_128_digest("\n".join(texts.values()).encode())
    return (
        content_hash,
        xxhash.xxh3_64_digest(repr(sorted(layout)).encode()),
        json.dumps(tree),
    )


def _get_child_signatures(node: Node) -> list[str]:
    return sorted({f"{child.tag} {child.label}" for child in node.children})


def _decode_tree(encoded: str) -> Node:
    def build_node(fields: list) -> Node:
        return Node(*fields[:-1], [build_node(child) for child in fields[-1]])

    return build_node(json.loads(encoded))


def _truncate_long_runs(node: Node) -> Node:
    """Drop the middle of long sibling runs so that aligning a page takes linear time."""

    def head_and_tail(indices: list[int], n: int) -> list[int]:
        return sorted({*indices[:n], *indices[-n:]})

    runs = defaultdict(list)
    for index, child in enumerate(node.children):
        runs[child.tag, child.label, *_get_child_signatures(child)].append(index)
    indices = head_and_tail(
        sorted(i for run in runs.values() for i in head_and_tail(run, _RUN_ENDS)),
        _CHILD_ENDS,
    )
    return node._replace(
        children=[_truncate_long_runs(node.children[index]) for index in indices]
    )


def _iter_block_slots(
    node: Node, alignment: Mapping[int, int], slot: int = -1
) -> Iterator[tuple[Node, int]]:
    """Yield each text block with its slot, falling back to its nearest aligned ancestor's slot."""
    slot = alignment.get(node.number, slot)
    for child in node.children:
        if child.digest:
            yield child, alignment.get(child.number, slot)
        else:
            yield from _iter_block_slots(child, alignment, slot)


def _subtree_sums(tree: Node, node_weights: Mapping[int, float]) -> dict[int, float]:
    sums = {}
    for node in reversed(list(tree.walk())):
        sums[node.number] = node_weights.get(node.number, 0)
        for child in node.children:
            sums[node.number] += sums[child.number]
    return sums


def _decode_wrapper(encoded: str | None) -> tuple[Node | None, int, set, dict]:
    """Return the prototype, page count, constants and variable text weight under each slot."""
    if encoded is None:
        return None, 0, set(), {}
    wrapper = json.loads(encoded)
    prototype = _decode_tree(wrapper["prototype"])
    slots = wrapper["slots"]
    constants = {
        (slot["slot"], digest) for slot in slots for digest in slot["constants"]
    }
    slot_weights = _subtree_sums(
        prototype, {slot["slot"]: slot["varying"] for slot in slots}
    )
    return prototype, wrapper["pages"], constants, slot_weights


def _extract_main_text(
    html: str,
    prototype: Node | None,
    pages: int,
    constants: set,
    slot_weights: dict,
    rule: TemplateRule,
) -> str:
    tree, texts = parse_page(html)
    alignment = align_trees(tree, prototype) if prototype else {}
    blocks = _iter_block_slots(tree, alignment)
    variable_weights = {
        block.number: block.weight
        for block, slot in blocks
        if (slot, block.digest) not in constants
    }
    weights = _subtree_sums(tree, variable_weights) | {
        node_id: slot_weights[slot] for node_id, slot in alignment.items()
    }
    content = _find_content_node(tree, weights, rule.content_share)
    keep_all_blocks = content.tag == "article" and pages < rule.pages_within_article
    included_ids = (
        texts.keys() if keep_all_blocks else texts.keys() & variable_weights.keys()
    )
    return " ".join(
        texts[node.number] for node in content.walk() if node.number in included_ids
    )


def _find_content_node(node: Node, weights: Mapping[int, float], share: float) -> Node:
    """Descend into the child with the most variable text, unless that would split the content."""
    candidates = [child for child in node.children if weights[child.number]]
    if node.tag == "article" or not candidates:
        return node
    best = max(candidates, key=lambda child: weights[child.number])
    siblings = [child for child in candidates if child is not best]

    def is_similar(sibling: Node) -> bool:
        same_signature = (sibling.tag, sibling.label) == (best.tag, best.label)
        return same_signature and (
            best.tag == "section"
            or _get_child_signatures(sibling) == _get_child_signatures(best)
        )

    def is_prose(child: Node) -> bool:
        return child.tag in PROSE_TAGS or not child.tag

    def has_title(sibling: Node) -> bool:
        return any(
            descendant.tag == "h1" and weights[descendant.number]
            for descendant in sibling.walk()
        )

    is_self_contained = best.tag in ("article", "main") or (
        weights[best.number]
        >= share * sum(weights[child.number] for child in candidates)
        and not any(map(is_prose, candidates))
        and not any(map(has_title, siblings))
    )
    if is_self_contained and not any(map(is_similar, siblings)):
        return _find_content_node(best, weights, share)
    return node
