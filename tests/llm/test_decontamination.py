import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.decontamination import remove_benchmark_passages
from cardwarden.llm.fm_index import PADDING, FmIndex, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_df,
    create_docs_df,
    generate_text,
    words,
)

SYMBOLS = st.integers(1, 3)
ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        item_tokens = split(item_text)
        for start in range(max(len(item_tokens) - 9, bool(item_tokens))):
            item_ids_by_ngram.setdefault(
                tuple(item_tokens[start : start + 10]), set()
            ).add(item_id)
    tokens = split(text)
    matched_positions = set()
    matched_ids = set()
    for width in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(tokens) - width + 1):
            if ids := item_ids_by_ngram.get(tuple(tokens[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= ids
    remaining_tokens = [
        word
        for position, word in enumerate(tokens)
        if position not in matched_positions
    ]
    return (
        len(tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        remaining_tokens,
    )


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=200))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols * 3, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=300), st.lists(st.lists(SYMBOLS, min_size=1, max_size=4))
)
def test_fm_index_matches_linear_scan(symbols, patterns):
    symbols = [3, *symbols]
    padded = np.array(
        [[PADDING] * (4 - len(pattern)) + pattern for pattern in patterns], int
    ).reshape(-1, 4)
    matches = zip(*FmIndex(np.array(symbols), sample_step=5).find(padded))
    assert sorted(matches) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 2000, "block_characters": 1500}],
    ids=["defaults", "blocks"],
)
def test_decontamination_matches_brute_force(spark, options):
    rng = random.Random(6)
    items = list(enumerate(" ".join(words(rng, rng.randint(3, 40))) for _ in range(24)))
    items += [
        (100, items[2][1]),
        (3, "Straße, İstanbul"),
        (None, "x"),
        (101, None),
        (102, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 4000)} {items[0][1]}",
        *items[4][1].split(" ", 5)[4:],
    ]
    for _ in range(80):
        excerpt = rng.choice(items[:24])[1].split()[rng.choice([0, 0, 4]) :]
        excerpt = rng.choice([" ", ",\n", "_"]).join(
            excerpt[: rng.choice([9, 10, 11, 50])]
        )
        texts.append(
            " ".join(
                [
                    generate_text(rng, 1, "east"),
                    excerpt.upper(),
                    generate_text(rng, 1),
                    excerpt,
                ]
            )
        )
    docs_df = create_docs_df(spark, texts)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    actual = collect_sorted_by_id(
        remove_benchmark_passages(docs_df, benchmark_df, **options)
    )

    assert sum(row.n_hit > 0 for row in actual) > 30
    for text, row in zip(texts, actual, strict=True):
        assert (row.n_words, row.n_hit, row["items"], split(row.text)) == brute_force(
            text, items
        )
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = create_docs_df(
        spark, ["red green", "blue", "a red green blue sky"]
    ).coalesce(1)
    actual = collect_sorted_by_id(
        remove_benchmark_passages(
            docs_df, create_df(spark, [(1, "red green blue")], ITEMS_SCHEMA)
        )
    )
    assert [row.text for row in actual] == ["red green", "blue", "a  sky"]


def test_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    docs_df = create_docs_df(spark, ["a red fox 🙂 b"])
    benchmark_df = create_df(spark, [(1, "Red fox 🙂")], ITEMS_SCHEMA)

    def require_bigint_columns(action):
        def wrapper(df, *args):
            assert {dtype for _, dtype in df.dtypes} == {"bigint"}
            return action(df, *args)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(benchmark_df),
                name,
                require_bigint_columns(getattr(type(benchmark_df), name)),
            )
        result_df = remove_benchmark_passages(docs_df, benchmark_df, block_characters=5)
    assert [(row.text, row["items"]) for row in result_df.collect()] == [
        ("a  b", ["1"])
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, "a b", "x"), (1, "a b", None), (1, "a b", None)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, n_hit string")
    benchmark_df = create_df(spark, [(1, "B")], ITEMS_SCHEMA)
    empty_benchmark_df = create_df(spark, [], ITEMS_SCHEMA)
    actual = collect_sorted_by_id(
        remove_benchmark_passages(docs_df, benchmark_df, keep=docs_df.columns)
    )
    assert [(row.doc_id, row.n_hit) for row in actual] == [(None, 1), (1, 1), (1, 1)]
    assert {
        row.text
        for row in remove_benchmark_passages(docs_df, empty_benchmark_df).collect()
    } == {"a b"}
    assert (
        remove_benchmark_passages(create_docs_df(spark, []), benchmark_df).collect()
        == []
    )
    assert (
        remove_benchmark_passages(create_docs_df(spark, [None]), benchmark_df)
        .first()
        .n_words
        == 0
    )
