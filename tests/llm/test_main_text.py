import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from replaylake.llm import jobs
from replaylake.llm.chain_crf import ChainCrf, compute_marginals
from replaylake.llm.html_blocks import leaf_blocks
from replaylake.llm.main_text import (
    generate_training_pages,
    extract_main_text,
    train_extractor,
)
from replaylake.llm.page_features import extract_block_features
from replaylake.llm.rows import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

# Synthetic page layouts. The article is a title and three paragraphs; everything else is boilerplate.
LAYOUTS = [
    """<header><h1>{x}</h1></header><div id="cookieNotice"><p>{y}</p></div><main><p>{z}</p><article>
       <h1>{title}</h1><p>{a}<div class="ad-slot"><p>{x}</p></div><ul><li>{b}</ul><div>{c}</div>
       <section class="comments"><article><p>{y}</p><p>{z}</p></article></section></article></main>
       <aside><p>{x}</p></aside><form><p>{y}</p><button>{z}</button></form><footer>{x}</footer>""",
    """<body class="has-sidebar"><div class="menu"><a href="/">{x}</a></div><div class="post-body"><h2>{title}</h2>
       <p>{a}</p><blockquote>{b}</blockquote><p>{c}</p></div><div class="sidebar"><p>{y}</p><p>{z}</p></div>""",
    """<div><ul><li><a href="/">{x}</a><li><a href="/">{y}</a></ul></div>
       <div><h1>{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div><div>&copy; {z}</div>""",
    """<form id="page"><div class="menu"><a href="/">{x}</a></div><div id="content"><h1>{title}</h1><p>{a}<p>{b}<p>{c}
       </div><div class="footer">{z}</div></form>""",
    """<header><h1>{x}</h1></header><div class="layout sidebar-right"><article class="post comments-open"><h1>{title}
       </h1><p>{a}<p>{b}<p>{c}<div class="comment">{z}</div></article><div class="sidebar"><p>{y}</div></div>""",
    """<div role="main"><article><h1>{title}</h1><p>{a} <span class="ad">{y}</span><p>{b}<p>{c}</article>
       <article><h3><a href="/next">{x}</a></h3><p>{z}</p></article><article></article></div>""",
    """<div class="sidebar"><article><h1>{x}</h1><p>{y}</article></div><div><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div>""",
    """<div id="content"><h1 class="entry-title">{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div>""",
    """<main><h1>{title}</h1><div class="post-meta">{a}</div><div class="body"><p>{b}</p><p>{c}</p></div></main>""",
    """<main><h1>{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p></main><article><a href="/next">{x}</a></article>""",
    """<header>{x}</header><article class="post social-media"><h2>{title}</h2><p>{a}<p>{b}<p>{c}</article>""",
    """<article><h1>{title}</h1><p>{a}</p><section id="related-work"><p>{b}</p><p>{c}</p></section></article>""",
    """<main><header><h1>{title}</h1></header><p>{a}</p><p>{b}</p><p>{c}</p></main>""",
    """<article><h1>{title}</h1><p>{a}<p>{b}<p>{c}</article>
       <section id="discussion"><article><p>{z}</p></article></section>""",
    """<article><h1>{title}</h1><div><a href="/">{x}</a> <a href="/">{x}</a></div><p>{a}<p>{b}<p>{c}</article>""",
]

# More realistic synthetic layouts: a blog, a wiki, a news site, a documentation site and a legacy table-based page.
# Every {a}, {b}, {c} and {title} is part of the article.
SITE_LAYOUTS = [
    """<body class="single single-post"><div id="page" class="site"><a class="skip-link" href="#c">{x}</a>
       <header id="masthead"><p class="site-title"><a href="/">{x}</a></p><p class="site-description">{y}</p></header>
       <div id="primary"><main id="main"><article class="post-7 type-post hentry"><header class="entry-header">
       <h1>{title}</h1></header><div class="entry-content"><p>{a}</p><figure class="wp-block-image"><figcaption>{b}
       </figcaption></figure><p>{c}</p></div><footer class="entry-footer">{x} <a href="/t">{x}</a></footer></article>
       <div id="comments"><h2>{x}</h2><ol class="comment-list"><li class="comment"><article class="comment-body">
       <footer>{x}</footer><div class="comment-content"><p>{z} {y}</p></div></article></ol></div></main></div>
       <footer id="colophon"><div class="site-info">{y}</div></footer></div>""",
    """<div id="content" role="main"><div id="siteNotice">{z}</div><h1 id="firstHeading">{title}</h1>
       <div id="bodyContent"><div class="parser-output"><p>{a}</p><div id="toc"><ul><li><a href="#1">{x}</a></ul></div>
       <table class="wikitable"><tr><td>{b}</table><p>{c}</p></div><div id="catlinks"><a href="/c">{x}</a></div></div>
       </div><div id="navigation"><h2>{x}</h2><ul><li><a href="/">{y}</a></ul></div>
       <div id="footer"><ul><li>{z}<li>{y}</ul></div>""",
    """<div class="cmp-consent"><p>{z} {y}</p></div><header><nav><a href="/">{x}</a></nav></header><main>
       <div class="grid"><article><div class="hero"><h1>{title}</h1><p class="standfirst">{b}</p></div>
       <div class="share-tools"><a href="/s">{x}</a></div><div class="text-block"><p>{a}</p></div>
       <div class="advert-wrapper"><span>{x}</span></div><div class="text-block"><p>{c}</p></div></article>
       <section class="most-read"><h2>{x}</h2><ol><li><a href="/1">{y}</a><li><a href="/2">{z}</a></ol></section></div>
       </main><footer><p>&copy; {y}</p></footer>""",
    """<div class="related" role="navigation"><ul><li><a href="/i">{x}</a></ul></div><div class="document">
       <div class="bodywrapper"><div class="body" role="main"><section id="usage"><h1>{title}</h1><p>{a}</p>
       <div class="highlight"><pre>{b}</pre></div><section id="options"><dl><dd><p>{c}</p></dl></section></section>
       </div></div><div class="sphinxsidebar" role="navigation"><h3>{x}</h3><p><a href="/n">{y}</a></p></div></div>
       <div class="footer">&copy; {z}</div>""",
    """<table><tr><td colspan="2"><b>{x}</b></td></tr><tr><td><a href="/1">{x}</a><br><a href="/2">{y}</a></td>
       <td><h2>{title}</h2><p>{a}<p>{b}<p>{c}</td></tr></table><hr><center>&copy; {y}</center>""",
]


def make_page(layout: str, seed: int) -> tuple[str, str]:
    word_counts = {"title": 4, "a": 40, "b": 25, "c": 30, "x": 2, "y": 9, "z": 12}
    parts = {
        name: generate_text(10 * seed + i, num_words) + "."
        for i, (name, num_words) in enumerate(word_counts.items())
    }
    return layout.format(**parts), "\n".join(
        parts[name] for name in ("title", "a", "b", "c")
    )


def run_extractor(spark, extractor: ChainCrf, rows: list[tuple]):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    return extract_main_text(pages_df, extractor).select("page_id", "text")


@pytest.fixture(scope="module")
def extractor(spark, test_data):
    return train_extractor(
        generate_training_pages(
            read_corpus_table(spark, f"{test_data}/sf0.01", "pages")
        )
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><p>a<!-- b -->c",
            ["ac"],
        ),
        (
            "<p> a &amp;lt;\n&#233;&nbsp;<b>b</b>c<br>d <p><b>e<p>f</i></p>g<hr>h",
            ["a &lt; é bc d", "e", "f", "g", "h"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><div hidden><p>d</div>e<span style='display: none'>f",
            [*"abce"],
        ),
        ("1 < 2 &c <![if x]> </div><a href=", ["1 < 2 &c"]),
        (
            "<p>a<svg><path/><text>b</text></svg>c<noscript><div>d</div></noscript>e",
            ["ace"],
        ),
    ],
)
def test_leaf_blocks(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


@given(st.lists(st.floats(-3, 3), min_size=5, max_size=11))
def test_viterbi_and_marginals_match_brute_force(values):
    transitions = np.reshape(values[:4], (2, 2))
    scores = np.array(values[4:])
    paths = np.array(list(product((0, 1), repeat=len(scores))))
    weights = np.exp(
        paths @ scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    model = ChainCrf(
        {str(i): score for i, score in enumerate(values[4:])}, transitions.tolist()
    )
    decoded = model.decode([[name] for name in model.weights])
    assert weights[(paths == decoded).all(axis=1)][0] == pytest.approx(weights.max())
    assert compute_marginals(scores, np.arange(len(scores)), transitions)[
        0
    ] == pytest.approx(weights @ paths / weights.sum())


def test_generalizes_to_unseen_layouts(spark, extractor):
    pages, texts = zip(
        *(make_page(layout, seed) for layout in LAYOUTS for seed in range(5))
    )
    assert_rows_equal(
        run_extractor(spark, extractor, list(enumerate(pages))), list(enumerate(texts))
    )


def test_block_precision_and_recall_on_site_layouts(extractor):
    confusion = Counter()
    for page, text in (
        make_page(layout, seed) for layout in SITE_LAYOUTS for seed in range(10)
    ):
        blocks = leaf_blocks(page)
        confusion.update(
            zip(
                extractor.decode(extract_block_features(blocks)),
                (block.text in text.split("\n") for block in blocks),
            )
        )
    true_pos = confusion[True, True]
    false_pos = confusion[True, False]
    false_neg = confusion[False, True]
    assert (
        true_pos / (true_pos + false_pos) >= 0.9
        and true_pos / (true_pos + false_neg) >= 0.9
    )


def test_training_labels_override_misleading_markup(spark):
    layout = "<article><div>{y}</div><div>{z}</div></article><aside><h1>{title}</h1><p>{a}<p>{b}<p>{c}</aside>{x}"
    training_rows = [*(make_page(layout, seed) for seed in range(1, 40)), (None, None)]
    extractor = train_extractor(
        spark.createDataFrame(training_rows, "html string, main_text string")
    )
    page, text = make_page(layout, 0)
    assert_rows_equal(run_extractor(spark, extractor, [(0, page)]), [(0, text)])


def test_handles_edge_case_pages(spark, extractor):
    lines = [generate_text(i, 20) for i in range(20_000)]
    long_page = "<article>" + "".join(f"<div><b>{line}" for line in lines)
    pages = [
        (1, None),
        (2, ""),
        (None, "<nav>a</nav>"),
        (3, "<article>a"),
        (3, "<article>a"),
        (4, long_page),
    ]
    expected = [(1, ""), (2, ""), (None, ""), (3, "a"), (3, "a"), (4, "\n".join(lines))]
    minimal_pages = [(5, lines[0]), (6, "<p>a</p>")]
    assert_rows_equal(
        run_extractor(spark, extractor, pages + minimal_pages),
        [*expected, (5, lines[0]), (6, "a")],
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], "page_id long, html string")
    assert (
        extract_main_text(
            pages_df, train_extractor(generate_training_pages(pages_df))
        ).collect()
        == []
    )


def test_job_extracts_article_text(spark, test_data):
    data_dir, expected = f"{test_data}/sf0.1", []
    for page_id, url, page in read_corpus_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, data_dir), expected)
