import random
import re
from itertools import accumulate, pairwise

from cardwarden.llm.sentence_spans import SpanLength, remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_df,
    create_docs_df,
    generate_text,
    sentences,
    words,
)

SHORT_SPAN = SpanLength(sentences=2, least_words=4, enough_words=6)


def split_sentences(text):
    doc_sentences = []
    for line in (text or "").encode().split(b"\n"):
        doc_sentences.append([])
        for word in line.split():
            doc_sentences[-1].append(word)
            if re.search(rb"""[.!?]["')\]]?$""", word):
                doc_sentences.append([])
    return [sentence for sentence in doc_sentences if sentence]


def spans(doc_sentences, span_length):
    def meets_min_length(start, end):
        word_count = sum(map(len, doc_sentences[start:end]))
        meets_sentence_rule = (
            end - start >= span_length.sentences
            and word_count >= span_length.least_words
        )
        return meets_sentence_rule or word_count >= span_length.enough_words

    return [
        (start, end)
        for start in range(len(doc_sentences))
        for end in range(
            start + 1, min(start + span_length.enough_words, len(doc_sentences)) + 1
        )
        if meets_min_length(start, end)
        and not (meets_min_length(start + 1, end) and meets_min_length(start, end - 1))
    ]


def brute_force(texts, span_length):
    """Return the sentences of each text after removing repeated spans, as lists of words."""
    seen, results = set(), []
    for text in texts:
        doc_sentences, removed_positions = split_sentences(text), set()
        tokens, offsets = sum(doc_sentences, []), list(
            accumulate(map(len, doc_sentences), initial=0)
        )
        token_ranges = {
            (offsets[start], offsets[end])
            for start, end in spans(doc_sentences, span_length)
        }
        token_ranges |= {(start, start + 51) for start in range(len(tokens) - 50)}
        for start, end in sorted(token_ranges):
            key = b" ".join(tokens[start:end]).lower()
            if key in seen:
                removed_positions.update(range(start, end))
            seen.add(key)
        remaining = (
            [
                tokens[position]
                for position in range(*bounds)
                if position not in removed_positions
            ]
            for bounds in pairwise(offsets)
        )
        results.append([sentence for sentence in remaining if sentence])
    return results


def test_removed_sentences_match_brute_force(spark):
    rng = random.Random(4)
    passages = [sentences(rng, rng.randint(1, 9)) for _ in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Again and again. " * 40,
        generate_text(rng, 3000),
    ]
    for _ in range(150):
        doc_sentences = [*sentences(rng, rng.randint(0, 4)), *rng.choice(passages)]
        doc_sentences += [
            *sentences(rng, rng.randint(0, 2), "east"),
            *rng.choice(passages),
        ]
        texts.append(
            "".join(
                sentence + rng.choice([" ", "\n", '" ']) for sentence in doc_sentences
            )
        )
    actual = collect_sorted_by_id(remove_repeated_spans(create_docs_df(spark, texts)))

    assert sum(row.n_removed_sentences > 0 for row in actual) > 50
    for text, row, expected_sentences in zip(
        texts, actual, brute_force(texts, SpanLength()), strict=True
    ):
        assert (row.text or "").encode().split() == [
            word for sentence in expected_sentences for word in sentence
        ]
        assert (
            row.n_sentences
            == len(split_sentences(text))
            == len(expected_sentences) + row.n_removed_sentences
        )
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text


def test_removes_repeats_over_fifty_words_regardless_of_sentence_boundaries(spark):
    rng, texts, expected = random.Random(5), [], []
    for case_index, sentence_ends in enumerate(
        [(), (25,), (15, 24, 35), (20, 23, 26, 29)] * 12
    ):
        passage = words(rng, [50, 51, 52, 65, 140][case_index % 5])
        passage = [
            word + "." * (position in sentence_ends)
            for position, word in enumerate(passage)
        ]
        for copy_index in range(4):
            prefix = [
                f"b{case_index}-{copy_index}-{position}"
                for position in range(rng.randint(1, 40))
            ]
            suffix = [f"a{case_index}-{copy_index}", "ends."]
            texts.append(" ".join(prefix + passage + suffix))
            expected.append(
                " ".join(prefix + suffix)
                if copy_index and len(passage) > 50
                else texts[-1]
            )
    rows = list(enumerate(texts, -50))
    rng.shuffle(rows)
    assert [
        row.text
        for row in collect_sorted_by_id(remove_repeated_spans(create_df(spark, rows)))
    ] == expected


def test_word_windows_handle_repeats_within_document_and_null_or_duplicate_ids(spark):
    passage = " ".join(words(random.Random(6), 51))
    rows = [
        (None, f"a {passage} b {passage}\nc"),
        *[(1, f"d {passage}")] * 3,
        (2, f"{passage} é"),
    ]
    actual = collect_sorted_by_id(remove_repeated_spans(create_df(spark, rows)))
    assert [row.text for row in actual] == [
        f"a {passage} b\nc",
        *[f"d {passage}"] * 3,
        "é",
    ]


def test_span_removal_preserves_surrounding_line_breaks(spark):
    texts = [
        "One two. Three four.",
        "Ünder. ONE  two.\nThree four.\nOver.",
        "Start.\nOne two. Three four. End.",
        "One two. Three four.",
        "Yes. No. Something else entirely new.",
        "Yes. No. Another thing.",
    ]
    actual = collect_sorted_by_id(
        remove_repeated_spans(create_docs_df(spark, texts), SHORT_SPAN)
    )
    expected = [texts[0], "Ünder.\nOver.", "Start.\nEnd.", "", texts[4], texts[5]]
    assert [row.text for row in actual] == expected


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    text = "One two. Three four."
    rows = [(None, text, "a", "b"), *[(1, text, "c", None)] * 2, (2, text, None, "d")]
    docs_df = create_df(
        spark, rows, "doc_id bigint, text string, hash string, n_sentences string"
    )
    actual = collect_sorted_by_id(
        remove_repeated_spans(docs_df, SHORT_SPAN, keep=docs_df.columns)
    )
    assert [(row.doc_id, row.hash, row.text, row.n_sentences) for row in actual] == [
        (None, "a", text, 2),
        (1, "c", text, 2),
        (1, "c", text, 2),
        (2, None, "", 2),
    ]


def test_handles_empty_input_and_null_or_empty_texts(spark):
    assert remove_repeated_spans(create_docs_df(spark, [])).collect() == []
    actual = collect_sorted_by_id(
        remove_repeated_spans(create_docs_df(spark, [None, ""]))
    )
    assert [tuple(row) for row in actual] == [(0, None, 0, 0, []), (1, "", 0, 0, [])]
