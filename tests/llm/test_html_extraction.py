import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.html_blocks import extract_leaf_blocks
from cardwarden.llm.html_extraction import extract_main_text, train_block_classifier
from cardwarden.llm.lstm import BiLstm
from tests.llm.support import collect_sorted_by_id, create_df, generate_text, words

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic page layouts. The model is trained on the "plain" layout only.
LAYOUTS = {
    "plain": "<nav>{links}</nav><article>{article}</article><footer>{short}</footer>",
    "semantic": (
        "<header><h1>{short}</h1>{links}</header><div class='cookie-notice'><p>{long}</div>"
        "<main><article>{article}<div class=ad>{long}</div>{more}<aside><p>{long}</aside></article>"
        "<section id=comments><h3>{short}</h3><article><p>{long}</p></article></section></main>"
        "<form><label>{short}<input></label><button>Go</button></form><footer><p>{long}</footer>"
    ),
    "classes": (
        "<div id=topMenu>{links}</div><div class='wrapper has-sidebar'><div class=post-content>"
        "{article}{more}</div><div class=sidebar><p>{long}</p>{links}</div></div>"
        "<div class=site-footer>{short}</div>"
    ),
    "unmarked": "<div>{links}</div><div class=x1>{article}{more}</div><div>{links}</div>",
}


def page(rng, layout, paragraphs=4):
    main_blocks = [
        " ".join(words(rng, 5)),
        *(generate_text(rng, 5) for _ in range(paragraphs)),
    ]
    article = f"<h1>{main_blocks[0]}</h1>" + "".join(
        f"<p>{text}</p>" for text in main_blocks[1:]
    )
    extra_blocks = [
        " ".join(words(rng, 3)),
        generate_text(rng, 1),
        generate_text(rng, 1),
        generate_text(rng, 5),
    ]
    body = LAYOUTS[layout].format(
        article=article,
        more="<h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p>".format(*extra_blocks),
        links="<ul>"
        + "".join(f"<li><a href=/>{word}</a>" for word in words(rng, 5))
        + "</ul>",
        short=" ".join(words(rng, 4)),
        long=generate_text(rng, 4),
    )
    html = (
        f"<!DOCTYPE html><html><head><title>t</title></head><body>{body}</body></html>"
    )
    return html, "\n".join(main_blocks + extra_blocks * ("{more}" in LAYOUTS[layout]))


def create_pages_df(spark, html_pages):
    return create_df(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(html_pages)],
        PAGES_SCHEMA,
    )


def texts(spark, network, html_pages):
    return [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(create_pages_df(spark, html_pages), network)
        )
    ]


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(14)
    html_pages = [
        None,
        "",
        "<p>no article",
        *(page(rng, "plain")[0] for _ in range(40)),
    ]
    return train_block_classifier(create_pages_df(spark, html_pages))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_held_out_pages(spark, network, layout):
    rng = random.Random(15)
    html_pages, expected = zip(
        *(page(rng, layout, rng.randint(1, 9)) for _ in range(40))
    )
    actual = texts(spark, network, html_pages)
    assert sum(map(str.__eq__, actual, expected)) >= (
        36 if layout == "unmarked" else 40
    )


def test_long_page_is_not_truncated(spark, network):
    html, expected = page(random.Random(16), "semantic", paragraphs=5000)
    assert texts(spark, network, [html]) == [expected]


def test_handles_edge_case_rows_and_empty_input(spark, network):
    assert texts(spark, network, [None, "", "<", "<div>" * 5000])[:2] == ["", ""]
    rows = [(None, "u", "<article>é &lt; x</article>", "old")] * 2
    pages_df = create_df(spark, rows, f"{PAGES_SCHEMA}, text string")
    actual = extract_main_text(pages_df, network, keep=["page_id", "text"]).collect()
    assert [tuple(row) for row in actual] == [(None, "é < x", 1, 1)] * 2
    assert (
        texts(spark, train_block_classifier(create_pages_df(spark, []), layouts=4), [])
        == []
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p> a\n b&nbsp;c<b>d</b><br>e &amp;amp; &#233;&#x41;<p>f",
            ["a b cd e &amp; éA", "f"],
        ),
        ("<script>x='</p><p>y'</script><style>p{}</style>a<!-- <p>b -->c", ["ac"]),
        ("<div>a<div>b</div>c</div></span></div>d", ["a", "b", "c", "d"]),
        ("<p hidden>a<p>b<span style='display: none'><span>c</span>d</span>e", ["be"]),
        ("<p>a<svg><title>b</title><g>c</g></svg>d<select><option>e</select>", ["ad"]),
        ("<p title='a>b'>c<![odd]>d<a href='cut off", ["cd"]),
    ],
)
def test_extracts_blocks_from_edge_case_markup(html, expected):
    assert [block.text for block in extract_leaf_blocks(html)] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;='\" ax", "<p", "<li>", "</ul>", "<svg>", "<!--"])
    )
)
def test_parses_arbitrary_markup_without_empty_blocks(fragments):
    assert all(block.text for block in extract_leaf_blocks("".join(fragments)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(17)
    network = BiLstm(inputs=3, hidden=2)
    network.weights = {
        name: rng.normal(size=weight.shape) for name, weight in network.weights.items()
    }
    features = rng.normal(size=(8, 3))
    offsets = np.array([0, 2, 2, 7, 8])
    labels = np.arange(8) % 2

    def compute_loss():
        logits = network.logits(features, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_logits_use_bidirectional_context_within_sequence_only():
    network = BiLstm(inputs=3)
    features = np.random.default_rng(18).normal(size=(9, 3))
    offsets = np.array([0, 2, 7, 9])
    for perturbed_index in range(9):
        perturbed_features = features + (np.arange(9) == perturbed_index)[:, None]
        logit_changed = (
            network.logits(perturbed_features, offsets)[4]
            != network.logits(features, offsets)[4]
        )
        assert logit_changed == (2 <= perturbed_index < 7)
