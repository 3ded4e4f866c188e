import html
import random
import re

import pytest

from pinglake.llm import wrappers
from pinglake.llm.dom import align_trees, parse_page
from pinglake.llm.queries import page_texts
from pinglake.llm.tables import SCHEMAS
from pinglake.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.corpus import collect_sorted, generate_text, read_parquet_rows
from tests.support import make_dataframe

# Synthetic site layouts. The first three have no semantic markup to identify boilerplate.
LAYOUTS = {
    "boxes.example": """<div class=k1>Welcome to our wonderful site of many things</div>
        <div class=k2><div class=q><h1>{title}</h1>{paragraphs}<p>Sign up for more.</p></div>
        <div class=r><div>{rotating}</div><div>{remark}</div></div></div><div>Imprint</div>""",
    "tables.example": """<table><tr><td><a href=/a>{rotating}</a><br><a href=/b>{remark}</a>
        <td><h2>{title}</h2>{paragraphs}<tr><td>Best viewed in any browser</table>""",
    "flat.example": "<p>The daily example</p><p>{title}</p>{paragraphs}<p>Thanks for reading</p>",
    "semantic.example": """<header><h1>Site</h1></header><nav>{rotating}</nav><main><article>
        <header><h1>{title}</h1></header><div class="ad-slot">{remark}</div>{paragraphs}
        <p>First published here.</p><form>Email <input></form></article>
        <section id=comments><article>{remark} {paragraphs}</article></section></main>
        <aside>{remark}</aside><footer>{rotating}</footer>""",
}


def make_site_pages(page_numbers: range) -> tuple[list[tuple], list[str]]:
    pages, texts = [], []
    for host, layout in LAYOUTS.items():
        for n in page_numbers:
            title, *paragraphs = [
                generate_text(f"{host}{n}/{part}", 30) for part in range(2 + n % 11)
            ]
            page_html = layout.format(
                title=title,
                paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
                rotating=generate_text(n % 3, 25),
                remark=generate_text(f"remark{n}", 12),
            )
            pages.append((len(pages), f"https://{host}/{n}", page_html))
            texts.append(" ".join([title, *paragraphs]))
    return pages, texts


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    rows = collect_sorted(
        extract_main_text(make_dataframe(spark, SCHEMAS["pages"], pages), **options),
        "page_id",
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return [row["text"] for row in rows]


@pytest.mark.parametrize("broadcast_bytes", [wrappers.BROADCAST_BYTES, 0])
def test_induced_wrappers_generalize_to_unseen_pages(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(wrappers, "BROADCAST_BYTES", broadcast_bytes)
    induced_wrappers = induce_wrappers(
        make_dataframe(spark, SCHEMAS["pages"], make_site_pages(range(8))[0])
    )
    pages, texts = make_site_pages(range(30))
    assert extract_texts(spark, pages, wrappers=induced_wrappers) == texts


def test_page_texts_returns_article_text_for_every_page(spark, data_dir):
    def extract_article_text(source: str) -> str:
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_parquet_rows(data_dir, "pages")
    }
    assert (
        dict(page_texts(spark, data_dir).select("page_id", "text").collect())
        == expected
    )


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    article_html = "<div>Menu</div><div><h1>One</h1><p>The story</p></div>"
    pages = [(n, "http://copies.example/", article_html) for n in range(20)]
    pages.append(
        (
            20,
            "http://COPIES.example:80/b",
            article_html.replace("One", "2").replace("The", "A"),
        )
    )
    pages += [
        (21 + n, "//two.example", f"<article><h1>Same</h1>v{n}</article>")
        for n in (0, 1)
    ]
    assert extract_texts(spark, pages) == ["One The story"] * 20 + [
        "2 A story",
        "Same v0",
        "Same v1",
    ]


def test_extraction_handles_malformed_and_edge_case_html(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "a < b &amp;&#x1F600; &lt;p&gt;\n\t&nbsp;c": "a < b &😀 <p> c",
        "<P title='>'>un<b>bro</b>ken<BR>line": "unbroken line",
        "<!-- <p>no -->yes<script>'</p>'</script>": "yes",
        f"&#{'9' * 5000};": "\ufffd",
        "<p>shown <span hidden>a <span>b</span> c</span><a href=x>link</a><p cut": "shown link",
        "<div>" * 5000 + "deep": "deep",
        "<p>word " * 30_000: " ".join(["word"] * 30_000),
    }
    for url in (None, "http://alone{}.example/"):
        pages = [(n, url and url.format(n), source) for n, source in enumerate(cases)]
        assert extract_texts(spark, pages) == list(cases.values())


def test_main_content_container_is_not_treated_as_boilerplate(spark):
    article_html = "<h1>Title</h1><p>The whole of the story</p>"
    body_html = f"<nav>Menu</nav><article>{article_html}<form>Email</form></article><aside>Side</aside>"
    container_pages = [
        f"<form id=page>{body_html}</form>",
        f"<a href=#top>Skip</a><form><div class=content-sidebar-wrap>{body_html}</div></form>",
        f"<article class='post comments-open'>{article_html}<div class=comments>First!</div></article>",
        f"<nav><a href=/>Never closed</a><article>{article_html}</article>",
    ]
    notice = f"<div class=cookie-notice><h1>Cookies</h1><p>{generate_text('notice', 50)}</p></div>"
    cases = dict.fromkeys(container_pages, "Title The whole of the story") | {
        f"{notice}<article>Brief</article>": "Brief",
        f"{notice}<article></article>": "",
        f"{notice}<p>{generate_text('story', 60)}": generate_text("story", 60),
        "<header><h1>Site</h1><p>A page without a story</p></header>": "",
    }
    pages = [(n, f"http://alone{n}.example/", source) for n, source in enumerate(cases)]
    assert extract_texts(spark, pages) == list(cases.values())


def test_tree_alignment_preserves_order_and_matches_identical_text():
    tree, texts = parse_page("<div><p>a<p>b<p>end</div><ul><li>x</ul><h2>y</h2>")
    other_tree, other_texts = parse_page("<h2>z</h2><div><p>c<p>end<p>d</div>")
    alignment = align_trees(tree, other_tree)
    aligned_texts = {
        texts[node_id]: other_texts[alignment[node_id]]
        for node_id in texts.keys() & alignment.keys()
    }
    assert aligned_texts in ({"a": "c", "end": "end"}, {"b": "c", "end": "end"})


def test_parser_preserves_text_under_arbitrary_tag_nesting():
    rng = random.Random(1)
    tags = [
        f"<{slash}{tag}>"
        for tag in "p div li ul td tr b a span h1".split()
        for slash in ("", "/")
    ]
    for _ in range(500):
        source = "".join(f"{rng.choice(tags)} w{n} " for n in range(30))
        tree, texts = parse_page(source)
        actual = [texts[node.number] for node in tree.walk() if node.number in texts]
        assert " ".join(actual) == " ".join(f"w{n}" for n in range(30))
