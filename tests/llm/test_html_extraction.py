"""HTML extraction tests. All pages, articles and reader comments are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.dom import ANNOTATION, Node, parse
from panelcast.llm.dom_features import node_features
from panelcast.llm.html_extraction import ExtractorLearner, decode, extract_text
from panelcast.llm.page_layouts import annotated_page
from panelcast.llm.queries import page_texts
from panelcast.session import create_local_df
from panelcast.sources.tables import read_table
from tests.llm.corpus import sort_rows, prose, add_conflicting_columns

ARTICLE_BLOCKS = [
    "Tea & biscuits",
    prose(1, 60),
    "How to brew",
    prose(2, 45),
    "Short.",
    prose(3, 70),
]
ARTICLE_HTML = (
    "<h1>Tea &amp; biscuits</h1><p>{}</p><h2>{}</h2><p>{}</p><p>{}<p>{}</p>".format(
        *ARTICLE_BLOCKS[1:]
    )
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{prose(n, 90)}</p></div>" for n in range(5)
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">The Daily Cup</a></h1><nav>{LINKS_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}<aside><p>{prose(4, 30)}</p></aside></article>
        <section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section></main>
        <form><p>Sign up for more</p><input><button>Go</button></form>
        <footer>{prose(5, 20)}</footer>""",
    "named": f"""<div class="cookie-notice"><p>{prose(6, 30)}</p></div>
        <div id="topNav">{LINKS_HTML}</div><div class="page has-sidebar">
        <div class="post-body">{ARTICLE_HTML}<div class="ad">Buy tea</div></div>
        <div class="sidebar"><p>{prose(4, 50)}</p>{LINKS_HTML}</div>
        <div class="comment-list">{COMMENTS_HTML}</div>
        </div><div class="site-footer">{prose(5, 20)}</div>""",
    "bare": f"""<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div>
        <div>{prose(5, 9)}</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{prose(5, 9)}</table>",
    "alone": ARTICLE_HTML,
}


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def model(spark):
    """Extractor model trained only on the generated layouts."""
    return ExtractorLearner().fit(add_conflicting_columns(pages(spark, [])))


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c&nbsp;d<br>e<p>&lt;f&gt; &#233;&amp",
            ["ab c d", "e", "<f> é&"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<div>a<div hidden>x</div>b<i style="display: none">y</i></div></div>c',
            ["a", "b", "c"],
        ),
        ("<ul><li>a<li>b</ul><svg><text>x</text></svg>1 < 2", ["a", "b", "1 < 2"]),
        (f"&#{'9' * 5000}; <![if x]>a", ["\ufffd a"]),
        ("<p>Watch <video><p>No video here</p></video> now</p>", ["Watch now"]),
        (
            "<p>a<noscript><div>x</div></noscript><button><p>y</button>b<datalist>z",
            ["ab"],
        ),
        ("<b><p>bold</b> and plain</p>next", ["bold and plain", "next"]),
        ("<i hidden><p>x</i></p>seen", ["seen"]),
        ("<div>a</p>b</br>c</span>d</div>", ["a", "b", "cd"]),
    ],
)
def test_parse_extracts_visible_text_blocks(source, blocks):
    assert [node.text for node in parse(source) if node.text] == blocks


def test_misnested_inline_end_tag_does_not_close_article():
    nodes = parse("<font><article><p>first</font></p><p>second</p></article><p>outside")
    article = next(node for node in nodes if node.tag == "article")
    assert [node.text for node in nodes[: article.end] if node.text] == [
        "first",
        "second",
    ]


FRAGMENTS = [
    "<a href>",
    *'<p> </p> <div> </div> </a> <li> <td> <h1> <br/> < > & &# " x'.split(),
]
FRAGMENTS += ["<!", "<![", "<!--", "<b>", "</b>", "<button>", "</button>"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_parses_to_well_formed_tree(source):
    nodes = parse(source)
    for i, node in enumerate(nodes[1:], 1):
        assert node.parent < i < node.end <= nodes[node.parent].end
    single = node_features([nodes])
    batched = node_features([parse(ARTICLE_HTML), nodes])
    assert all(
        (values == batched[name][-len(nodes) :]).all()
        for name, values in single.items()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), max_size=7))
def test_decode_finds_optimal_consistent_labels(node_specs):
    nodes = [
        Node(0, "html"),
        *(Node(seed % n, "div") for n, (seed, _) in enumerate(node_specs, 1)),
    ]
    margins = [0, *(margin for _, margin in node_specs)]
    scores = {
        labels: sum(
            margin * is_selected for margin, is_selected in zip(margins, labels)
        )
        for labels in product([False, True], repeat=len(nodes))
        if all(
            labels[node.parent] >= is_selected
            for node, is_selected in zip(nodes, labels)
        )
    }
    assert scores[tuple(decode(nodes, margins))] == max(scores.values())


def test_extracts_article_from_handwritten_layouts(spark, model):
    pages_df = pages(spark, ((0, *layout) for layout in LAYOUTS.items()))
    actual = extract_text(pages_df, model).collect()
    assert {row.url: row.text.split("\n") for row in actual} == dict.fromkeys(
        LAYOUTS, ARTICLE_BLOCKS
    )


def test_precision_and_recall_on_held_out_layouts(spark, model):
    sources = [annotated_page(seed) for seed in range(10_000, 10_300)]
    unlabelled = (
        (n, None, source.replace(ANNOTATION, "data-x"))
        for n, source in enumerate(sources)
    )
    n_correct = n_extracted = n_expected = 0
    for row in extract_text(pages(spark, unlabelled), model).collect():
        expected = {node.text for node in parse(sources[row.page_id]) if node.is_main}
        extracted = set(row.text.split("\n"))
        n_correct += sum(map(len, extracted & expected))
        n_extracted += sum(map(len, extracted))
        n_expected += sum(map(len, expected))
    assert n_correct / n_extracted > 0.97 and n_correct / n_expected > 0.97


def test_handles_edge_case_pages_and_empty_input(spark, model):
    lines = [prose(seed, 30) for seed in range(5000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS_HTML}</nav><footer>All rights reserved</footer>", ""),
        (4, "u", "<div>" * 20_000 + ARTICLE_HTML, "\n".join(ARTICLE_BLOCKS)),
        (5, "u", "<article><p>" + "<p>".join(lines), "\n".join(lines)),
        *[(None, "u", ARTICLE_HTML, "\n".join(ARTICLE_BLOCKS))] * 2,
    ]
    actual = extract_text(
        add_conflicting_columns(pages(spark, (case[:3] for case in cases))), model
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_text(pages(spark, []), model).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, medium_dir):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return text, len(text)

    input_pages = sorted(read_table(spark, medium_dir, "pages").collect())
    expected = [
        (page.page_id, page.url, *extract_article(page.html)) for page in input_pages
    ]
    assert sorted(page_texts(spark, medium_dir).collect()) == expected
