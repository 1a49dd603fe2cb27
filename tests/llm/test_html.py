"""Tests for HTML text extraction. All pages, articles and reader comments here are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors

from guichet.llm.corpus import Corpus
from guichet.llm.html.dom import Page
from guichet.llm.html.extraction import (
    Extractor,
    decode,
    extract_main_text,
    starter_extractor,
    train_trees,
)
from guichet.llm.html.features import Forest, compute_node_features
from guichet.llm.html.layouts import generate_synthetic_pages
from guichet.llm.queries import main_texts
from tests.llm.corpora import values_ordered_by_id, documents, generate_text

# Handwritten layouts, held out from the extractor's training data.
LAYOUTS = {
    "semantic": """<header><a href=/>Site</a><nav>{menu}</nav></header><main><article><h1>{title}
        </h1>{body}<footer>{note}</footer></article><section id=comments><h2>Replies</h2>{comments}
        </section></main><aside><p>{note}</p>{menu}</aside><footer><p>{note}</p></footer>""",
    "named": """<div id=cookieBanner>{note}<button>OK</button></div><div class=navbar>{menu}</div>
        <div class=row><div class="col left-sidebar"><p>{note}</p></div><div class="col post">
        <h1>{title}</h1><div class=entry-content>{first}<div class=ad-slot>{note}</div>{rest}</div>
        <div class=comment-list>{comments}</div></div></div><div id=footer>{note}</div>""",
    "obfuscated": """<div class=x1>{menu}</div><div class=k9><div class=q2><h1>{title}</h1>{body}
        </div><div class=z7><h3>More</h3>{menu}</div><div class=w4><h3>Replies</h3>{comments}</div>
        </div><div class=u8>{note}</div>""",
    "table": """<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD>{menu}<TR><TD colspan=3>
        <SMALL>{note}</SMALL></TABLE>""",
    "comments_inside": """<nav>{menu}</nav><article><header><h1>{title}</h1></header>{first}
        <aside>{note}</aside>{rest}<form><p>{note}</p><input></form><div class=comments>{comments}
        </div></article>""",
    "sections": """<nav>{menu}</nav><main><h1>{title}</h1><section>{first}</section>
        <div class=sponsored><p>{note}</p></div><section>{rest}</section></main>""",
    "roles": """<div role=banner>{note}</div><div role=navigation>{menu}</div><div role=main>
        <h1>{title}</h1>{body}</div><div role=complementary><p>{note}</p></div>""",
    "misleading": """<div class="page has-comments"><div class=top>{menu}</div>
        <div class="story ad-free"><h1>{title}</h1>{body}</div><div class=sidebar-content>
        <p>{note}</p></div><article class=comment>{comments}</article></div>""",
    "bare": "{menu}<h1>{title}</h1>{body}<div class=copyright>{note}</div>",
}


def extract_text_blocks(html: str) -> list[str]:
    return [node.text for node in Page(html).nodes if node.text]


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title = generate_text(rng.random(), 6)
    note = generate_text(rng.random(), rng.randint(5, 40))
    blocks = [
        generate_text(rng.random(), rng.randint(1, 90))
        for _ in range(rng.randint(2, 15))
    ]
    first, *rest = (f"<p>{block}</p>" for block in blocks)
    comments = "".join(
        f"<div><b>{generate_text(n, 2)}</b><p>{generate_text(rng.random(), 40)}</p></div>"
        for n in range(rng.randint(2, 8))
    )
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/{n}>{generate_text(n, 1)}</a>" for n in range(6))
        + "</ul>"
    )
    parts = {"first": first, "rest": "".join(rest), "body": first + "".join(rest)}
    body = layout.format(title=title, note=note, menu=menu, comments=comments, **parts)
    return f"<title>{title} - Site</title>{body}", "\n\n".join([title, *blocks])


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&#33;&#x21; &eacute;\n\t c&nbsp;d ", ["a &lt; b!! é c d"]),
        (
            "<p><b>un</b>closed<br>line<p>next</b></i><div>last",
            ["unclosed line", "next", "last"],
        ),
        (
            'a<script>var t="</p><p>";</script>b<style>p{}</STYLE ><!-- <p>c -->d',
            ["abd"],
        ),
        ("<a title='x > y' href=z>1 < 2</a><![endif]><?xml?>", ["1 < 2"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e<hr>f", list("abcdef")),
        ("<div hidden><div>a</div>b</div>c<span style='display: none'>d</span>", ["c"]),
        ("<div><button>unclosed</div><p>a<svg><title>b</title></svg>c<svg/>d", ["acd"]),
        ("<p hidden>a<b>b</b><!-- -->c<p>d<p hidden>e<p hidden>f<h2>g", ["d", "g"]),
        ("<ul><li hidden>a<ul><li>b</ul><p>c<li>d</ul>", ["d"]),
        ("a<!-- unclosed <p>b", ["a"]),
        pytest.param(f"&#{'9' * 5000};", ["�"], id="overlong reference"),
    ],
)
def test_parses_malformed_html_into_clean_text_blocks(markup, blocks):
    assert extract_text_blocks(markup) == blocks


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> </a> <a href=x> <td> <nav> <h1> <svg> <!-- < > & = ' x y"


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map(" ".join),
        min_size=1,
        max_size=3,
    )
)
def test_node_features_are_independent_of_other_pages_in_batch(html_docs):
    pages = [Page(html) for html in html_docs]
    per_page_features = np.hstack(
        [compute_node_features(Forest([page])) for page in pages]
    )
    assert np.array_equal(compute_node_features(Forest(pages)), per_page_features)


def test_decode_returns_highest_scoring_consistent_labeling():
    forest = Forest([Page("<div><p>a</p>b<div></div></div><ul><li>c<li>d</ul>")])
    children = [
        set(np.flatnonzero(forest.parent == node)) - {node} for node in forest.index
    ]
    consistent_labelings = [
        labels
        for labels in product([False, True], repeat=len(children))
        if all(
            node.text or is_content == any(labels[child] for child in child_indices)
            for node, is_content, child_indices in zip(forest.nodes, labels, children)
        )
    ]
    for scores in np.random.default_rng(0).normal(size=(200, len(children))):
        assert tuple(decode(forest, scores)) == max(
            consistent_labelings, key=lambda labels: scores @ labels
        )


def test_flattened_tree_scores_match_spark_model(spark):
    model = train_trees(
        generate_synthetic_pages(spark, 40), max_pages=20, trees=3, depth=3
    )
    features = compute_node_features(
        Forest([Page(render_layout(LAYOUTS["named"], 0)[0])])
    )
    expected = [
        model.predictProbability(Vectors.dense(node_features))[1]
        for node_features in features.T
    ]
    log_odds = Extractor.of(spark, model).score(features)
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_are_extracted_from_held_out_layouts(spark, layout):
    html_docs, expected_texts = zip(
        *(render_layout(LAYOUTS[layout], seed) for seed in range(100))
    )
    pages_df = documents(spark, html_docs).toDF("page_id", "html")
    extracted_texts = values_ordered_by_id(
        extract_main_text(pages_df, starter_extractor(spark)), "text"
    )
    assert (
        sum(
            actual == expected
            for actual, expected in zip(extracted_texts, expected_texts)
        )
        >= 90
    )


def test_extracts_exact_article_text_from_recorded_pages(spark, recorded_data):
    html_docs = values_ordered_by_id(Corpus(spark, recorded_data).pages(), "html")
    articles = [
        html.partition("<article>")[2].partition("</article>")[0] for html in html_docs
    ]
    expected = ["\n\n".join(extract_text_blocks(article)) for article in articles]
    assert values_ordered_by_id(main_texts(spark, recorded_data), "text") == expected


def test_deeply_nested_and_long_pages_are_not_truncated(spark):
    blocks = [generate_text(n, 20) for n in range(5000)]
    html_docs = [
        "<div>" * 50_000 + f"<article><p>{blocks[0]}",
        "<article><p>" + "<p>".join(blocks),
    ]
    pages_df = documents(spark, html_docs).toDF("page_id", "html")
    extracted_texts = values_ordered_by_id(
        extract_main_text(pages_df, starter_extractor(spark)), "text"
    )
    assert extracted_texts == [blocks[0], "\n\n".join(blocks)]
