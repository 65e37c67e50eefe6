import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardwarden.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    replace_random_words,
    create_df,
    generate_text,
    words,
)

# Extra columns whose names collide with the operators' output columns.
EXTRA_COLUMNS_SCHEMA = f"{DOCUMENTS_SCHEMA}, score string, removed_spans string, count string, `a.b` string"


def write_tables(spark, data_dir, document_rows, benchmark_rows):
    create_df(spark, document_rows, EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def document(doc_id, text, lang="north"):
    return doc_id, text, lang, None, len(text or ""), "s", "r", "c", "dotted"


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(22)
    clean_texts = [generate_text(rng, 40) for _ in range(12)]
    passage = generate_text(rng, 10)
    question = " ".join(words(rng, 25))
    prefix = generate_text(rng, 20)
    suffix = generate_text(rng, 20)
    unique_text = generate_text(rng, 20)
    expected = dict(enumerate(clean_texts)) | {
        20: f"{prefix} {passage}",
        21: suffix,
        22: f"{unique_text} ",
    }
    texts = expected | {21: f"{passage} {suffix}", 22: f"{unique_text} {question}"}
    texts |= {
        30: clean_texts[0],
        31: replace_random_words(rng, clean_texts[1], 3),
        32: passage,
        33: question,
    }
    rows = [document(doc_id, text) for doc_id, text in texts.items()] + [
        document(2, clean_texts[2])
    ]
    rows += [
        document(40, None),
        document(41, "1 + 1"),
        document(42, "日本語の文章", None),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(1, question)])

    token_ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_clean_edge_case_rows(spark, tmp_path, stage):
    rng = random.Random(23)
    rows = [
        (None, generate_text(rng), *[None] * 7),
        document(1, generate_text(rng, 5000)),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(None, None)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert [tuple(row) for row in collect_sorted_by_id(result_df)] == rows


def test_passage_removal_updates_n_chars_and_preserves_null_and_empty_texts(
    spark, tmp_path
):
    rows = [
        document(1, "é secret x"),
        document(2, None),
        document(3, ""),
        document(4, "Secret!"),
    ]
    data_dir = write_tables(spark, tmp_path, [], [(1, "secret")])
    actual = collect_sorted_by_id(
        corpus_pipeline.cut_benchmark_passages(
            spark, create_df(spark, rows, EXTRA_COLUMNS_SCHEMA), data_dir
        )
    )
    assert [(row.text, row.n_chars) for row in actual] == [
        ("é  x", 4),
        (None, 0),
        ("", 0),
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
