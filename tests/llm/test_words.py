import random
import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.repeats import find_repeated_hashes
from cardwarden.llm.tasks import bounded_sample, slice_batches
from cardwarden.llm.words import NOT_SPACE, TextBatch, hash_sequences
from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df

TEXTS_STRATEGY = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_TEXTS), st.text()), max_size=6
)


def make_sliced_texts(strings):
    """Build a TextBatch from an Arrow slice with a nonzero offset, as a Spark task would."""
    return TextBatch.of(pa.array(["before", *strings, "after"])[1:-1])


def listed(words):
    vocabulary, word_ids = words.vocabulary()
    flat_words = vocabulary.take(word_ids).to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_splitting_matches_regex(strings):
    texts = make_sliced_texts(strings)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in strings]
    assert listed(texts.words(NOT_SPACE)) == expected


def test_word_splitting_supports_unicode_letters():
    texts = make_sliced_texts(EDGE_CASE_TEXTS)
    expected = [regex.findall(r"[\p{L}\p{M}]+", text or "") for text in EDGE_CASE_TEXTS]
    assert listed(texts.words(texts.letter_marks())) == expected


def test_only_equal_words_have_equal_hashes():
    words = [
        stem * length + suffix
        for length in range(60)
        for stem in "a"
        for suffix in "bc\x00"
    ]
    hashes = (
        make_sliced_texts([" ".join(words), "\n".join(words)]).words(NOT_SPACE).hashes()
    )
    assert len(set(hashes)) == len(words)
    assert np.array_equal(*np.split(hashes, 2))


def test_sequence_hash_depends_on_order_but_not_position():
    hashes = make_sliced_texts(["a b c b a b c"]).words(NOT_SPACE).hashes()
    first, reverse, repeated = hash_sequences(
        hashes, np.array([0, 2, 4]), np.array([3, 5, 7])
    )
    assert first == repeated != reverse


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "bbbb", "c" * 20, "", "dd"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], "text", 8)
    ]
    assert slices == [["aaaa", None, "bbbb"], ["c" * 20], ["", "dd"]]


def test_finds_repeated_hashes_across_ranges_and_with_hot_key(spark):
    rng = random.Random(1)
    values_by_doc = [{0, *rng.sample(range(1, 3000), 5)} for _ in range(300)]

    def parse_hashes(texts):
        parsed = [list(map(int, text.split())) for text in texts.strings().to_pylist()]
        row_indices = np.repeat(np.arange(len(parsed)), list(map(len, parsed)))
        return np.concatenate(parsed).astype(np.uint64) << 51, row_indices

    docs_df = create_docs_df(
        spark, [" ".join(map(str, values)) for values in values_by_doc]
    )
    actual = [
        (row.doc_id, row.hash >> 51)
        for row in find_repeated_hashes(docs_df, parse_hashes, 500).collect()
    ]
    assert sorted(actual) == [
        (doc_id, value)
        for doc_id, values in enumerate(values_by_doc)
        for value in sorted(values)
        if sum(value in doc_values for doc_values in values_by_doc) > 1
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_docs_df(spark, map(str, range(100)))
    sample = bounded_sample(docs_df, "text", 10, seed=3)
    assert len(sample) == 10 and sample == bounded_sample(
        docs_df.repartition(5), "text", 10, seed=3
    )
