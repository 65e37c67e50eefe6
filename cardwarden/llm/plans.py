"""Predefined corpus jobs over a folder of ``documents``, ``pages`` and ``benchmark`` tables.

Each job is a function of ``(spark, folder)`` that applies one operator to a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm.decontamination import remove_benchmark_passages
from cardwarden.llm.html_extraction import extract_main_text, train_block_classifier
from cardwarden.llm.jaccard_join import jaccard_components
from cardwarden.llm.language_id import identify_languages, train_language_model
from cardwarden.llm.licence_scan import scan_licences, train_licence_model
from cardwarden.llm.packing import pack_documents
from cardwarden.llm.sentence_spans import remove_repeated_spans
from cardwarden.llm.token_counts import UnigramModel, count_tokens
from cardwarden.llm.token_files import read_token_files, write_token_files
from cardwarden.llm.tokenizing import Encoder, resolve_tokenizer_path
from cardwarden.storage.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packing_encoder(tokenizers: str | None = None) -> Encoder:
    """Return the byte-level BPE encoder, with the end token ID used for sequence packing."""
    return Encoder(resolve_tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=2)


def token_file_checksums(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    encoder = Encoder(resolve_tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1)
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output_path, encoder)
    tokenized_docs = read_token_files(spark, output_path)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences; return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), packing_encoder(tokenizers)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping only the first occurrence of each."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages")
    texts = extract_main_text(pages, train_block_classifier(pages))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def scan_document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence notices in each document."""
    docs = read_table(spark, folder, "documents")
    return scan_licences(docs, train_licence_model(docs))


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = F.coalesce(F.expr("crc32(string(doc_id)) % 3 = 1"), F.lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )
    return count_tokens(read_table(spark, folder, "documents"), model)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_components(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return remove_benchmark_passages(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
