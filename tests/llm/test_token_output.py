import json
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwarden.llm import tokenizing
from cardwarden.llm.packing import BestFitPacker, pack_documents
from cardwarden.llm.token_files import (
    MemoryMappedShard,
    read_token_files,
    write_token_files,
)
from cardwarden.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, create_df, create_docs_df, generate_text

END = 1
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\r\t.,'\"sdAZ09é́  \u0085\x1cΣ日🙂", max_size=30)


class TokenizerPair:
    """The encoder under test, paired with a reference ``tokenizers`` tokenizer."""

    def __init__(self, path):
        self.path, self.encoder = path, Encoder(path, END)
        self._library = Tokenizer.from_file(str(path))

    def expected(self, text):
        return [*self._library.encode(text or "", add_special_tokens=False).ids, END]

    def assert_agree(self, texts):
        ids, offsets = self.encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [self.expected(text) for text in texts]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def each_pair(request):
    return TokenizerPair(resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(resolve_tokenizer_path("byte_bpe_50k.json"))


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def make_edge_case_rows():
    rng = random.Random(10)
    texts = [*EDGE_CASE_TEXTS, '""" "', generate_text(rng, 800)]
    texts += [generate_text(rng, rng.randint(1, 6)) for _ in range(400)]
    rows = [(doc_id * 7 - 50, text, "extra") for doc_id, text in enumerate(texts)]
    rows += [
        (None, "no id", None),
        (4000, "b", None),
        (4000, "a", None),
        (4000, "a", None),
    ]
    rng.shuffle(rows)
    return rows


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.one_of(
            EDGE_CASE_TEXT_STRATEGY, st.text(), st.sampled_from(EDGE_CASE_TEXTS[:-1])
        ),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(each_pair, texts):
    each_pair.assert_agree(texts)


def test_encoder_matches_reference_after_cache_eviction(each_pair, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        each_pair.assert_agree(
            [generate_text(random.Random(seed), 300), *EDGE_CASE_TEXTS]
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(pair, tmp_path):
    config = json.loads(pair.path.read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    TokenizerPair(tmp_path / "other.json").assert_agree(
        ["one, two.\nthree", *EDGE_CASE_TEXTS]
    )


def test_token_files_round_trip(spark, pair, tmp_path):
    rows = make_edge_case_rows()
    docs_df = create_df(spark, rows, "doc_id bigint, text string, start string")
    manifest = write_token_files(
        docs_df, tmp_path.as_uri(), pair.encoder, 16, 4, shards=3
    ).collect()
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    expected = [pair.expected(text) for _, text, _ in rows]
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [unpack_token_ids(row) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    assert len(manifest) == 3
    token_stream = np.concatenate(expected)
    for entry in manifest:
        shard = MemoryMappedShard(tmp_path / entry.file)
        shard_tokens = token_stream[entry.start : entry.start + entry.n_tokens]
        assert len(shard) == entry.n_sequences
        for index in (len(shard) - 1, 0, 9):
            ids, mask = shard[index]
            assert len(ids) == len(mask) == 16 and not ids.flags.owndata
            assert (
                ids[mask].tolist()
                == shard_tokens[16 * index : 16 * index + 16].tolist()
            )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), pair.encoder)


def test_id_and_mask_reads_are_zero_copy(spark, pair, tmp_path):
    text = generate_text(random.Random(11), 40)
    [entry] = write_token_files(
        create_docs_df(spark, [text]), str(tmp_path), pair.encoder, 13
    ).collect()
    allocated_before = pa.total_allocated_bytes()
    shard = MemoryMappedShard(tmp_path / entry.file)
    views = [shard.views(index) for index in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not any(array.buffers()[1].is_mutable for view in views for array in view)
    unmasked = [token for ids, mask in views for token in ids.filter(mask).to_pylist()]
    assert unmasked == pair.expected(text)


def create_null_id_docs(spark):
    rng = random.Random(12)
    return create_df(spark, [(None, generate_text(rng, 2)) for _ in range(600)])


def test_null_doc_ids_do_not_skew_shards(spark, pair, tmp_path):
    docs_df = create_null_id_docs(spark)
    manifest_df = write_token_files(docs_df, str(tmp_path), pair.encoder, shards=4)
    assert max(entry.n_documents for entry in manifest_df.collect()) < 250
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    texts = sorted(row.text for row in docs_df.collect())
    assert [unpack_token_ids(row) for row in actual] == [
        pair.expected(text) for text in texts
    ]


def test_null_doc_ids_do_not_skew_packer_partitions(spark, pair):
    chunks_df = pack_documents(create_null_id_docs(spark), pair.encoder, packers=4)
    assert (
        max(
            count
            for _, count in chunks_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 250
    )


def test_empty_input_produces_no_files_or_chunks(spark, pair, tmp_path):
    assert (
        write_token_files(
            create_docs_df(spark, []), str(tmp_path), pair.encoder
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(create_docs_df(spark, []), pair.encoder).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_best_fit_matches_linear_scan_of_open_bins(lengths, max_open_bins):
    packer, fill_levels = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= 20), default=0
        )
        if best_fill or len(fill_levels) == max_open_bins:
            fill_levels.remove(best_fill or max(fill_levels))
        fill_levels += [best_fill + length] * (best_fill + length < 20)
        assert packer.place(length)[1] == best_fill


def test_packing_is_lossless_contiguous_and_efficient(spark, pair):
    rows = make_edge_case_rows()
    docs_df = create_df(spark, rows, "doc_id bigint, text string, length string")
    chunks = pack_documents(
        docs_df, pair.encoder, capacity=64, open_bins=32, packers=2
    ).collect()

    expected = []
    for doc_id, text, _ in rows:
        ids = pair.expected(text)
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, chunk_index, start, end - start, ids[start:end]))
    actual = [(*chunk[:4], unpack_token_ids(chunk)) for chunk in chunks]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 64
    assert sum(sequence_lengths.values()) > 0.98 * 64 * len(sequence_lengths)

    repacked_df = pack_documents(
        docs_df.repartition(3), pair.encoder, 64, open_bins=32, packers=2
    )
    assert repacked_df.collect() == chunks
