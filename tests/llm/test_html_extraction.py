"""Test main text extraction on synthetic page layouts the decision tree was not trained on."""

import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, when

from martkit.llm import html_extraction, jobs
from martkit.llm.decision_tree import Split, predict_row, fit_tree
from martkit.llm.html_blocks import FEATURES, extract_block_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_executed_plan

TITLE = "A title here"
FIRST = generate_text(1, 70)
SHORT = "Yes."
LAST = generate_text(2, 25)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
MENU_HTML = "<ul>" + "<li><a href='/x'>Home page</a>" * 5 + "</ul>"
BOILERPLATE_HTML = f"<p>{generate_text(3, 150)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><aside>{BOILERPLATE_HTML}</aside><article>{ARTICLE_HTML}"
    f"<form><label>Your mail</label><input><button>Go</button></form></article>"
    f"<section class='comments'><article>{BOILERPLATE_HTML}</article></section><footer>{BOILERPLATE_HTML}</footer>",
    "classes": f"<div class='topNav'>{MENU_HTML}</div><div class='cookie-bar'>{BOILERPLATE_HTML}</div>"
    f"<div class='story-body'>{ARTICLE_HTML}<div class='ad_slot'>{BOILERPLATE_HTML}</div></div>"
    f"<div id='comment-7'><div class='content'>{BOILERPLATE_HTML}</div></div>",
    "roles": f"<div role='banner'>{BOILERPLATE_HTML}</div><div role='main'>{ARTICLE_HTML}</div>"
    f"<div role='contentinfo'>{BOILERPLATE_HTML}</div>",
    "wrapped": f"<form id='page'><div class='with-sidebar'><div class='post'>{ARTICLE_HTML}</div>"
    f"<div class='sidebar'>{MENU_HTML}<p>About this site.</p></div></div></form>",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>Made in a shed</div>",
    "unmarked comments": f"<div><p>{generate_text(4, 30)}</p></div>{MENU_HTML}<div><div>{ARTICLE_HTML}</div><div>"
    + f"<div><b><a href='/u'>Reader</a></b> last week{BOILERPLATE_HTML}</div>" * 3,
    "marked title only": f"{MENU_HTML}<div id='content'><h1 class='entry-title'>{TITLE}</h1>"
    f"<div class='text'><p>{FIRST}</p><p>{SHORT}</p></div><div><p>{LAST}</p></div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table><p>Made in a shed</p>",
    "unclosed": f"<nav>{MENU_HTML}<main><h1><a href='/'>{TITLE}</a></h1>"
    f"<p><i>{FIRST}<p>{SHORT}<p>{LAST}<a hre",
    "hidden": f"<title>Not this</title><script>var p = '</p><p>no';</script><article>{ARTICLE_HTML}"
    "<style>p{}</style><!-- <p>no</p> --><p hidden>no</p><div style='display: none'><p>no</div>"
    "<noscript>no</noscript><svg><text>no</text></svg><![if !mso]><![endif]></article>",
}


@pytest.fixture(scope="module")
def extract(spark):
    tree = html_extraction.fit_block_classifier(
        html_extraction.build_training_blocks(spark)
    )

    def extract_texts(pages):
        input_df = with_clashing_columns(create_documents_df(spark, pages))
        result_df = input_df.withColumn(
            "text", html_extraction.extract_main_text(tree, col("text"))
        )
        return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]

    return extract_texts


def test_extracts_only_article_text_from_every_layout(extract):
    article = "\n\n".join([TITLE, FIRST, SHORT, LAST])
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, article
    )


def test_handles_html_entities_whitespace_and_inline_markup(extract):
    page = "<article><p> a&amp;b\n\t&lt;p&gt; <b>bo</b>ld<br>x&#233;&nbsp;&#x1F642; 1 < 2<p>a<p>a"
    assert extract([page]) == ["a&b <p> bold xé 🙂 1 < 2\n\na\n\na"]


def test_handles_empty_malformed_deeply_nested_and_long_pages(extract):
    no_content_pages = [
        None,
        "",
        "<",
        "<p",
        "<!--",
        "<![x",
        "</p></div>",
        MENU_HTML,
        "<script>never closed",
    ]
    assert [text.strip("<") for text in extract(no_content_pages)] == [""] * len(
        no_content_pages
    )
    nested_page = "<div><b>" * 30_000 + FIRST + "</i>" * 30_000
    long_page = f"<p>{FIRST}" * 5000
    texts = extract([nested_page, long_page, f"<p>&#{'9' * 5000};", *EDGE_CASE_TEXTS])
    assert texts[:3] == [FIRST, "\n\n".join([FIRST] * 5000), "�"]
    assert extract([]) == []


def test_block_features_include_word_count_and_link_density_of_adjacent_blocks():
    _, (text, features), _ = extract_block_features(
        "<p><a href>ab</a> cd<p>one two three<p><a href>e</a>"
    )
    assert (text, features[:6]) == ("one two three", (3, 0.0, 2, 0.5, 1, 1.0))


def test_job_extracts_article_from_every_sample_page(spark, small_data):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        jobs.read_corpus_table(spark, small_data, "pages")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>.*</article>", page)[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = jobs.page_main_texts(spark, small_data)
    assert collect_sorted_rows(result_df) == expected
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_classifier_is_accurate_on_held_out_blocks(spark):
    train_df, test_df = html_extraction.build_training_blocks(spark).randomSplit(
        [0.7, 0.3], seed=1
    )
    tree = html_extraction.fit_block_classifier(train_df)
    assert (
        np.mean([predict_row(tree, row) == row.is_content for row in test_df.collect()])
        > 0.99
    )


def test_classifier_fits_custom_labels(spark):
    pages_df = create_documents_df(
        spark, ["".join(f"<p>{generate_text(n, n % 9 + 1)}" for n in range(60))]
    )
    blocks_df = pages_df.select(
        inline(html_extraction.extract_page_blocks(col("text")))
    )
    labelled_df = blocks_df.withColumn(
        "is_content", when(col("words") != 9, col("words") > 4)
    )
    assert html_extraction.fit_block_classifier(labelled_df) == Split(
        FEATURES.index("words"), 4.5, False, True
    )
    assert html_extraction.fit_block_classifier(labelled_df.limit(0)) is True


def test_tree_learns_feature_interaction_within_max_depth():
    features = np.random.default_rng(1).random((400, 3))
    labels = (features[:, 0] > 0.5) & (features[:, 2] < 0.3)
    assert [
        predict_row(fit_tree(features, labels, 2, 1), row) for row in features[:50]
    ] == labels[:50].tolist()
    assert fit_tree(features, labels, 0, 1) is False
