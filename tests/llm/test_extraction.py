"""Tests for HTML block parsing, LSTM gradients, and main text extraction on unseen pages. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from songshelf.llm import extraction, lstm, queries
from songshelf.llm.html_blocks import labels_from_markup, parse_blocks
from tests.helpers import physical_plan, rows
from tests.llm.corpus import random_text, run_sql, with_conflicting_columns

ARTICLE_BLOCKS = [
    "Harbor reopens",
    *(
        random_text(size, seed=size).replace("\n", " ") + "."
        for size in (60, 9, 85, 40)
    ),
]
BODY = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
OPINION = random_text(30, seed=3) + "."
UNSEEN_LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id="comments"><h2>Comments</h2><article><p>{OPINION}</p></article></section></main>
        <aside><p>{OPINION}</p></aside><footer><p>Imprint.</p></footer>""",
    "classes": f"""<div class="cookieNotice x9">This site stores cookies.</div><div id="topnav">{LINKS}</div>
        <div class="grid"><div class="story-text">{BODY}<div class="ad-box">{OPINION}</div></div>
        <div class="reader-comments"><div class="comment"><p>{OPINION}</p></div></div></div>
        <form><p>Get our letter.</p><input></form><div class="page-footer">Imprint.</div>""",
    "bare": f"""<div>{LINKS}</div><div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div></div>
        <div><p>Copyright by the harbor office.</p></div>""",
    "topics": f'<nav>{LINKS}</nav><article class="post category-social tag-advert has-comments">{BODY}</article>',
    "inline adverts": "<article>"
    + BODY.replace("</p>", '</p><ins class="ad">Buy boats now.</ins>', 1)
    + f'<span class="advert">{OPINION}</span></article>',
    "headed comments": f"<article>{BODY}<section><h2>Comments</h2><p>{OPINION}</p><p>Me too.</p></section></article>",
    "deep comments": f'<div class="post">{BODY}</div><section class="comments">{"<div>" * 100}{f"<p>{OPINION}" * 9}',
    "custom tags": f"<main>{BODY}<reader-comments><p>{OPINION}</p></reader-comments></main><site-footer>End.",
}


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return extraction.train(queries.read_pages(spark, data_dir), sample_pages=60)


def pages(spark, *markup):
    return spark.createDataFrame(
        list(enumerate(markup)), "page_id long, html string"
    ).coalesce(1)


def extract_block_texts(markup: str) -> list[str]:
    return [block.text for block in parse_blocks(markup)]


def test_parse_blocks_returns_visible_text_with_entities_decoded():
    markup = """<head><title>T</title><script>"</p>"</script><style>p{}</style><body>a <b>b</b>c&amp;lt;&#233;<!-- x -->
        <p>one\n\t two&nbsp;<br>three<p hidden>no<div style="display: none"><p>no</div><svg><title>no</title></svg>
        <table><tr><td>1<td>2 < 3</table></i></div><select><option>no</select><![if x]>end"""
    assert extract_block_texts(markup) == [
        "a bc&lt;é",
        "one two",
        "three",
        "1",
        "2 < 3",
        "end",
    ]
    assert extract_block_texts(f"&#{'0' * 5_000}65;&#{'9' * 5_000};") == [
        "A\N{REPLACEMENT CHARACTER}"
    ]


def test_markup_labels_include_article_and_exclude_boilerplate():
    blocks = parse_blocks(
        '<body class="has-sidebar">a<article><p>b<div class="adSlot">c</div>d</article><p>e'
    )
    assert labels_from_markup(blocks) == [False, True, False, True, False]
    assert labels_from_markup(parse_blocks("<p>a</p>")) is None


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <a <b> <svg> </div> <div> <head> <![ <!-- &# x > < ".split()
        )
    )
)
def test_malformed_html_produces_finite_features(fragments):
    if blocks := parse_blocks("".join(fragments)):
        assert np.isfinite(extraction.featurize_blocks(blocks).dense).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag = lstm.TokenBag(rng.integers(4, size=12), np.full(6, 2), rng.random(6))
    batch = lstm.Batch(np.array([2, 3, 1]), rng.normal(size=(6, 3)), (bag,))
    labels = rng.integers(2, size=6)
    shapes = {
        name: param.shape for name, param in lstm.init_weights(3, [2], 3, rng).items()
    } | {"bag0": (4, 2)}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def loss(overrides: dict) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * lstm.scores(weights | overrides, batch)
        ).mean()

    for name, gradient in lstm.compute_gradients(weights, batch, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            loss({name: weights[name] + delta}) - loss({name: weights[name] - delta})
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_diff, rel=1e-4), name


def test_extracts_articles_from_held_out_pages(spark, data_dir, weights):
    extracted = extraction.extract_articles(
        queries.read_pages(spark, data_dir), weights
    )
    assert "Exchange" not in physical_plan(extracted)
    articles = run_sql(
        "SELECT page_id, regexp_extract(html, '(?s)<article>.*</article>') FROM pages",
        data_dir,
    )
    lines = {
        i: (" ".join(html.unescape(part).split()) for part in re.split("<.*?>", markup))
        for i, markup in articles
    }
    assert (
        np.mean(
            [
                text == "\n".join(filter(None, lines[i]))
                for i, text in rows(extracted, "page_id", "text")
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS)
def test_extracts_articles_from_unseen_layouts(weights, layout):
    blocks = parse_blocks(f"<html><body>{UNSEEN_LAYOUTS[layout]}</body></html>")
    assert extraction.extract_main_blocks([blocks], weights) == [ARTICLE_BLOCKS]


def test_boilerplate_only_page_has_no_main_text(weights):
    form = "<form><h2>Sign in</h2><p>Enter your name and password to go on.</p><label>Name</label><input></form>"
    assert extraction.extract_main_blocks(
        [parse_blocks(f"<html><body><nav>{LINKS}</nav>{form}")], weights
    ) == [[]]


def test_inline_elements_do_not_split_sentences():
    [block] = parse_blocks(
        '<p>One <x-term>whole</x-term> <foo>plain</foo> <span class="share">sentence</span>.</p>'
    )
    assert (block.text, block.element.tag) == ("One whole plain sentence.", "p")


def test_batched_scores_match_stepwise_reference_lstm():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=param.shape)
        for name, param in lstm.init_weights(3, [], 4, rng).items()
    }
    sequences = [rng.normal(size=(length, 3)) for length in (2, 5, 1)]

    def run_lstm(steps, direction: str):
        hidden = cell = np.zeros(4)
        for x in steps:
            z = (
                x @ weights[f"{direction}_input"]
                + hidden @ weights[f"{direction}_state"]
                + weights[f"{direction}_bias"]
            )
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-z[:12].reshape(3, 4))
            )
            cell = forget_gate * cell + input_gate * np.tanh(z[12:])
            hidden = output_gate * np.tanh(cell)
            yield hidden @ weights[f"{direction}_score"]

    expected = [
        np.add(
            list(run_lstm(seq, "forward")), list(run_lstm(seq[::-1], "backward"))[::-1]
        )
        for seq in sequences
    ]
    batch = lstm.Batch(
        np.array(list(map(len, sequences))), np.concatenate(sequences), ()
    )
    assert lstm.scores(weights, batch) == pytest.approx(np.concatenate(expected))


def test_handles_edge_case_rows(spark, weights):
    long_page = f"<html><body><nav>{LINKS}</nav><article>{BODY}{f'<p>{ARTICLE_BLOCKS[1]}' * 3_000}</article><footer>End</footer>"
    deep_page = "<div>" * 3_000 + f"<article>{BODY}"
    short_page = "<article><p>Yes</p></article>"
    df = with_conflicting_columns(
        pages(
            spark,
            None,
            "",
            "<script>x</script>",
            long_page,
            deep_page,
            short_page,
            short_page,
        )
    )
    actual = [
        text
        for _, text in rows(
            extraction.extract_articles(df.withColumn("text", df.kept), weights),
            "page_id",
            "text",
        )
    ]
    assert [text.splitlines() for text in actual] == [
        [],
        [],
        [],
        ARTICLE_BLOCKS + [ARTICLE_BLOCKS[1]] * 3_000,
        ARTICLE_BLOCKS,
        ["Yes"],
        ["Yes"],
    ]


def test_gold_text_overrides_markup_labels_and_empty_input_is_allowed(spark):
    train_df = spark.range(40).selectExpr(
        "concat('<article>Teaser ', id, '</article><aside>Wanted ', id, '</aside>') AS html",
        "concat('Wanted ', id) AS gold",
    )
    weights = extraction.train(train_df, main_text="gold", layouts=1)
    assert (
        extraction.extract_articles(train_df, weights).filter("text != gold").isEmpty()
    )
    assert extraction.extract_articles(
        pages(spark), extraction.train(pages(spark), layouts=1)
    ).isEmpty()
