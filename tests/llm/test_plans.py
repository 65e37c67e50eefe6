"""Test the predefined corpus jobs against the sample tables."""

import re
import zlib
from html import unescape
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cardwarden.llm import plans, plans_sql
from cardwarden.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import collect_sorted_by_id

# Maps a keyword from each licence notice in the sample data to its licence family.
LICENCE_KEYWORDS = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "General Public": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "all-rights-reserved",
}


@pytest.fixture(scope="module")
def folder(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


def read_sorted_rows(folder: str, table: str, sort_key: str = "doc_id") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").sort_by(sort_key).to_pylist()


def encode_documents(
    folder: str, tokenizer_name: str, eos_token_id: int
) -> list[np.ndarray]:
    texts = [row["text"] for row in read_sorted_rows(folder, "documents")]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, eos_token_id], "<u4") for encoding in encodings]


@pytest.mark.parametrize(
    "job", [plans.near_duplicate_groups, plans.benchmark_contamination]
)
def test_job_matches_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = connection.sql(getattr(plans_sql, job.__name__.upper()))
        result_df = job(spark, folder)
        assert result_df.columns == list(expected.columns)
        assert [tuple(row) for row in collect_sorted_by_id(result_df)] == sorted(
            expected.fetchall()
        )


def test_token_files_match_reference_tokenizer(spark, folder):
    expected = encode_documents(folder, "word_bpe_49k.json", 1)
    offsets = accumulate(map(len, expected), initial=0)
    assert [
        row[1:]
        for row in collect_sorted_by_id(plans.token_file_checksums(spark, folder))
    ] == [
        (offset, len(token_ids), zlib.crc32(token_ids))
        for offset, token_ids in zip(offsets, expected)
    ]


def test_packed_pieces_match_reference_tokenizer_and_pack_efficiently(spark, folder):
    expected = encode_documents(folder, "byte_bpe_50k.json", 2)
    pieces = plans.packed_pieces(spark, folder).collect()
    total_tokens = sum(map(len, expected))
    assert sum(piece.length for piece in pieces) == total_tokens
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            expected[piece.doc_id][piece.start :][: piece.length]
        )
    assert len({piece.sequence_id for piece in pieces}) < 1.04 * total_tokens / 1024


def test_predicts_language_of_held_out_documents(spark, folder):
    pairs = zip(
        collect_sorted_by_id(plans.predict_document_languages(spark, folder)),
        read_sorted_rows(folder, "documents"),
    )
    is_correct = []
    for prediction, row in pairs:
        assert prediction.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        is_correct += [prediction.lang_pred == row["lang"]] * prediction.held_out
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_extracts_article_text_from_pages(spark, folder):
    def extract_article_text(html: str) -> str:
        paragraphs = html.split("<article>")[1].split("</article>")[0].split("<p>")
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        return "\n".join(filter(None, texts))

    expected = [
        extract_article_text(row["html"])
        for row in read_sorted_rows(folder, "pages", "page_id")
    ]
    actual = collect_sorted_by_id(plans.extract_page_texts(spark, folder))
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected
    ]


def test_detects_all_licence_notices_without_false_positives(spark, folder):
    expected = [
        sorted(
            family
            for keyword, family in LICENCE_KEYWORDS.items()
            if keyword in row["text"]
        )
        for row in read_sorted_rows(folder, "documents")
    ]
    assert any(expected)
    assert [
        row.licenses
        for row in collect_sorted_by_id(plans.scan_document_licences(spark, folder))
    ] == expected


def test_later_duplicates_are_emptied_and_match_original_token_count(spark, folder):
    texts = [row["text"] for row in read_sorted_rows(folder, "documents")]
    deduplicated = plans.texts_without_repeats
    token_counts = plans.document_token_counts
    deduplicated = collect_sorted_by_id(deduplicated(spark, folder))
    token_counts = collect_sorted_by_id(token_counts(spark, folder))
    duplicate_indices = [
        index
        for index, text in enumerate(texts)
        if texts.index(text) < index and len(text) > 500
    ]
    assert duplicate_indices
    for index in duplicate_indices:
        assert deduplicated[index].text == ""
        assert (
            token_counts[index].n_tokens
            == token_counts[texts.index(texts[index])].n_tokens
            > 0
        )
