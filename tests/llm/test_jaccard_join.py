import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cardwarden.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from cardwarden.llm.link_groups import EDGE_SCHEMA, find_connected_components
from cardwarden.llm.partenum import BAND_COUNT, PartEnum
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    create_df,
    create_docs_df,
    generate_text,
    words,
)


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force(texts):
    shingle_sets = [shingles(text) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def brute_force_links(texts):
    representatives, links = {}, []
    for doc_id, shingle_set in enumerate(map(shingles, texts)):
        if (
            shingle_set
            and (first_id := representatives.setdefault(frozenset(shingle_set), doc_id))
            != doc_id
        ):
            links.append((doc_id, first_id, len(shingle_set), 1.0))
    for (a, smaller_id), (b, larger_id) in combinations(representatives.items(), 2):
        intersection_size = len(a & b)
        if 100 * intersection_size >= 80 * (
            union_size := len(a) + len(b) - intersection_size
        ):
            links.append(
                (
                    larger_id,
                    smaller_id,
                    intersection_size,
                    intersection_size / union_size,
                )
            )
    return sorted(links)


def make_edge_case_corpus():
    """Build a corpus with near-threshold clusters, a transitive chain, boilerplate and exact-threshold pairs."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b  C", "a B\nc", "É", "é"]
    for num_words, num_copies in [(12, 6), (60, 40), (150, 70), (900, 8)]:
        base_text = " ".join(words(rng, num_words))
        texts += [
            replace_random_words(rng, base_text, rng.randint(0, num_words // 25 + 1))
            for _ in range(num_copies)
        ]
    chain = words(rng, 400)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    boilerplate = generate_text(rng, 10)
    texts += [
        " ".join([boilerplate, *words(rng, rng.randint(1, 60))]) for _ in range(60)
    ]
    for max_words in (9, 104):
        unique_words = [f"{max_words}-{index}" for index in range(max_words)]
        texts += [
            " ".join(unique_words),
            " ".join(unique_words[: (max_words - 4) * 4 // 5 + 4]),
        ]
        texts += [" ".join(unique_words[(max_words - 4) // 5 + 1 :])]
    long_text = " ".join(words(rng, 30_000))
    texts += [long_text, replace_random_words(rng, long_text, 500)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "options",
    [{}, {"crowded_bucket": 3, "block_documents": 4}],
    ids=["defaults", "tiny-blocks"],
)
def test_components_match_brute_force(spark, options):
    texts = make_edge_case_corpus()
    actual = collect_sorted_by_id(
        jaccard_components(create_docs_df(spark, texts), **options)
    )
    assert [tuple(row) for row in actual] == brute_force(texts)


def test_links_match_brute_force(spark):
    texts = make_edge_case_corpus()
    rows = [
        *enumerate(texts),
        *enumerate(texts[:20]),
        *((None, text) for text in texts[:20]),
    ]
    links_df = jaccard_links(
        create_df(spark, rows), crowded_bucket=16, block_documents=8
    )
    assert sorted(map(tuple, links_df.collect())) == brute_force_links(texts)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("domain", [2**64, 2**58], ids=["uniform", "crowded"])
def test_sets_at_threshold_meet_minimum_signature_overlap(threshold, domain):
    rng = np.random.default_rng(2)
    scheme = PartEnum(threshold)
    for union_size in [*range(1, 120), 700, 5000]:
        elements = rng.integers(1, domain, union_size, dtype=np.uint64)
        max_distance = int(union_size * (1 - threshold))
        num_dropped = rng.integers(max_distance + 1)
        pair = (
            elements[num_dropped:],
            elements[: union_size - max_distance + num_dropped],
        )
        shared_signatures = np.intersect1d(
            *(scheme.signatures(np.sort(subset)) for subset in pair)
        )
        counts_per_band = np.bincount((shared_signatures % BAND_COUNT).astype(int))
        assert any(
            count >= scheme.overlap(band) for band, count in enumerate(counts_per_band)
        )


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(3)
    scheme = PartEnum(Fraction(4, 5))
    sizes = [*range(1, 100)] * 3
    sets = [np.sort(rng.integers(1, 2**64, size, dtype=np.uint64)) for size in sizes]
    signatures = np.concatenate([scheme.signatures(elements) for elements in sets])
    assert len(np.unique(signatures)) == len(signatures)


def test_connected_components_merge_edges_across_many_stars(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100), 100)
    star = rng.sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((doc_id, star[0]) for doc_id in star),
        (200, 200),
    ]
    rng.shuffle(edges)
    actual = collect_sorted_by_id(
        find_connected_components(
            create_df(spark, edges, EDGE_SCHEMA), links_at_once=16
        )
    )
    assert [tuple(row) for row in actual] == [
        (doc_id, doc_id // 100 * 100) for doc_id in range(201)
    ]


def test_keeps_one_row_per_component_with_edge_case_ids_and_columns(spark):
    text = generate_text(random.Random(1))
    other_text = generate_text(random.Random(2))
    rows = [
        (text, 7, "a"),
        (text, 3, "b"),
        (text, 3, "b"),
        (text, None, "c"),
        (None, 8, "d"),
    ]
    rows += [
        (other_text, 9, "e"),
        ("a lesser text", 9, "f"),
        ("", 10, None),
        ("", 11, None),
    ]
    docs_df = create_df(spark, rows, "text string, doc_id bigint, component_id string")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[index] for index in (1, 3, 4, 5, 7, 8)]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("join", [jaccard_components, jaccard_links])
def test_empty_input_returns_no_rows(spark, join):
    assert join(create_docs_df(spark, [])).collect() == []
