import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from cardwarden.llm.token_counts import UnigramModel, count_tokens
from cardwarden.llm.tokenizing import resolve_tokenizer_path
from cardwarden.llm.words import TextBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_df,
    create_docs_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


def brute_force(text, pieces):
    """Compute reference counts and log-likelihoods with an independent forward pass per pre-token."""
    pre_tokens = re.findall(rb" +[^ ]*", b" " + text.encode()) if text else []
    totals = np.zeros(3)
    for pre_token in pre_tokens:
        viterbi, log_marginals = [(0.0, 0)], [0.0]
        for end in range(1, len(pre_token) + 1):
            starts = [
                start
                for start in range(max(end - 48, 0), end)
                if pre_token[start:end] in pieces
            ]
            scores = [(start, pieces[pre_token[start:end]]) for start in starts]
            viterbi.append(
                max(
                    (viterbi[start][0] + score, viterbi[start][1] - 1)
                    for start, score in scores
                )
            )
            log_marginals.append(
                np.logaddexp.reduce(
                    [log_marginals[start] + score for start, score in scores]
                )
            )
        totals += (-viterbi[-1][1], viterbi[-1][0], log_marginals[-1])
    return [len(pre_tokens), *totals]


def test_counts_and_likelihoods_match_brute_force(spark, model):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 20, language) for language in [*SYLLABLES] * 3),
    ]
    texts.append(generate_text(rng, 1000))
    actual = collect_sorted_by_id(count_tokens(create_docs_df(spark, texts), model))
    for text, row in zip(texts, actual, strict=True):
        assert list(row[1:]) == pytest.approx(brute_force(text, model.pieces), rel=1e-9)

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    assert actual[-1].n_tokens == pytest.approx(
        len(reference_tokenizer.encode(texts[-1])), rel=0.1
    )


@pytest.mark.parametrize("variants", [1, 40], ids=["few", "many"])
def test_long_text_without_spaces_is_scored_as_single_pre_token(spark, model, variants):
    unspaced_texts = ["日本語の文章です。" * 50, "information\nretrieval\t" * 60]
    texts = [
        f"{index}{unspaced_text}"
        for index in range(variants)
        for unspaced_text in unspaced_texts
    ]
    actual = collect_sorted_by_id(
        count_tokens(create_docs_df(spark, texts).coalesce(1), model)
    )
    for text, row in zip(texts, actual, strict=True):
        assert row.n_pre_tokens == 1
        assert list(row[1:]) == pytest.approx(brute_force(text, model.pieces), rel=1e-9)


@pytest.mark.parametrize("copies", [1, 40], ids=["few", "many"])
def test_marginal_likelihood_stays_finite_with_many_segmentations(copies):
    small_model = UnigramModel({" ": -1, "a": -1, "aa": -2})
    text = "a" * 3001
    actual = small_model.forward(TextBatch.of(pa.array([f" {text}"] * copies)))
    assert list(actual[:, -1]) == pytest.approx(
        brute_force(text, small_model.pieces)[1:], rel=1e-9
    )


def test_uses_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    small_model = UnigramModel({" ": -1, "a": -1, "b": -1, "ab": -2, "ba": -3})
    tie_row, unlikely_row, fallback_row = collect_sorted_by_id(
        count_tokens(create_docs_df(spark, ["ab", "ba", "é"]), small_model)
    )
    assert tie_row[2:] == (2, -3.0, pytest.approx(-3 + math.log(2)))
    assert (unlikely_row.n_tokens, fallback_row.n_tokens) == (3, 3)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [(None, "the", "x"), (1, None, None), (1, None, None)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, n_tokens string")
    actual = collect_sorted_by_id(count_tokens(docs_df, model, keep=docs_df.columns))
    assert [(row.doc_id, row.n_tokens) for row in actual] == [(None, 1), (1, 0), (1, 0)]
    assert count_tokens(create_docs_df(spark, []), model).collect() == []
