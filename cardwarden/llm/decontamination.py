"""Benchmark decontamination: find and remove corpus passages that occur in a benchmark."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    coverage_mask,
    offsets_to_segment_ids,
    pack_lists,
    concat_ranges,
    runs,
    segment_sums,
    unpack_lists,
)
from cardwarden.llm.fm_index import PADDING, FmIndex
from cardwarden.llm.tasks import MEGABYTE, Columns, annotate, ship_package
from cardwarden.llm.words import SPANS_TYPE, WORD_CHARACTERS, TextBatch, WordRanges
from cardwarden.storage.scratch import materialize

# Terminates each document in a shard's symbol sequence. Word ids start above this value.
_SEPARATOR = 1
_RESULT_SCHEMA = f"text string, n_words bigint, n_hit bigint, items array<string>, removed_spans {SPANS_TYPE}"
_BLOCK_SCHEMA = (
    "vocabulary array<string>, numbers array<int>, word_offsets array<bigint>, "
    "item_ids array<string>, holders array<int>, offsets array<bigint>"
)
# Matches a run of ``WORD_CHARACTERS``.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = 2 * MEGABYTE,
    block_characters: int = 4_000_000,
) -> DataFrame:
    """Remove the words in each row's ``text`` that match a benchmark window (word n-gram).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is any ``window_words`` consecutive words of a benchmark item's ``text``, or all
    of them if it has fewer. Overlapping and adjacent matches are removed as one span.

    Tasks build an FM-index for each ``shard_bytes`` of whole documents and search it for every
    window, so the corpus isn't shuffled. The benchmark's windows are deduplicated and hash
    partitioned into one block per ``block_characters`` of its text. Tasks read each materialized
    block from shared storage through ``pyarrow.fs``. Each block takes one pass over the corpus.

    The result has the ``keep`` columns plus ``text``, ``n_words``, ``n_hit`` (removed words),
    ``items`` (the distinct matched ``item_id`` values, sorted as strings) and ``removed_spans``;
    these replace kept columns of the same name. Rows are processed independently, so ids may be
    null or duplicated. A null text has no words and stays null; a long text gets its own shard.
    An item without words matches nothing. Matches of an item with a null id are removed but not
    listed. Empty input gives empty output, and an empty benchmark leaves the text unchanged.
    """
    state_col = f"earlier_{uuid4().hex}"
    state_type = "struct<hits: array<bigint>, items: array<string>>"

    def search_block(df: DataFrame, block: _BenchmarkBlock, is_last: bool) -> DataFrame:
        def search_shard(shard: pa.RecordBatch) -> Columns:
            texts = TextBatch.of(shard["text"])
            words = texts.lowered().words(WORD_CHARACTERS)
            hit_mask, items = _merged(
                *block.windows.search(words), shard[state_col], words
            )
            if is_last:
                return _remove_hit_words(
                    texts, words, hit_mask, shard["text"].is_valid()
                ) | {"items": items}
            return {state_col: _pack_hit_state(hit_mask, items, words)}

        schema, keep_cols = (
            (_RESULT_SCHEMA, keep)
            if is_last
            else (f"{state_col} {state_type}", {*keep, "text"})
        )
        return annotate(
            df, search_shard, schema, list(keep_cols), ["text", state_col], shard_bytes
        )

    df = docs.withColumn(
        state_col, F.expr(f"CAST(struct(array(), array()) AS {state_type})")
    )
    blocks = _build_benchmark_blocks(benchmark, window_words, block_characters)
    block = next(blocks)
    for next_block in blocks:
        df, block = materialize(search_block(df, block, is_last=False)), next_block
    return search_block(df, block, is_last=True)


@dataclass(frozen=True)
class _WindowIndex:
    """Distinct benchmark windows, stored as rows of indices into ``vocabulary``.

    The items that contain window ``i`` are ``item_ids[holders[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    patterns: np.ndarray
    item_ids: list[str]
    holders: np.ndarray
    offsets: np.ndarray

    def search(self, words: WordRanges) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of the shard's matched words, and the item ids matched in each text."""
        vocabulary, word_ids = words.vocabulary()
        index = FmIndex(
            np.insert(word_ids + _SEPARATOR + 1, words.offsets[1:], _SEPARATOR)
        )
        shard_word_ids = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        patterns = np.append(shard_word_ids + _SEPARATOR + 1, PADDING)[self.patterns]
        # Words missing from the shard were mapped to the separator, so skip their windows.
        candidates = np.flatnonzero((patterns != _SEPARATOR).all(axis=1))
        window_ids, positions = index.find(patterns[candidates])
        window_ids = candidates[window_ids]

        text_starts = words.offsets + np.arange(len(words.offsets))
        rows = text_starts.searchsorted(positions, "right") - 1
        starts = positions - rows
        widths = (self.patterns != PADDING).sum(axis=1)[window_ids]
        return coverage_mask(starts, starts + widths, len(words)), self._items(
            rows, window_ids, words
        )

    def _items(
        self, rows: np.ndarray, window_ids: np.ndarray, words: WordRanges
    ) -> list[set[str]]:
        items: list[set[str]] = [set() for _ in words.counts]
        order = np.argsort(rows)
        hit_rows, group_starts = np.unique(rows[order], return_index=True)
        for row, windows in zip(
            hit_rows, np.split(window_ids[order], group_starts[1:])
        ):
            windows = np.unique(windows)
            starts = self.offsets[windows]
            ends = self.offsets[windows + 1]
            item_indices = np.unique(self.holders[concat_ranges(starts, ends - starts)])
            items[row] = {self.item_ids[i] for i in item_indices}
        return items


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Parquet files holding at most one ``_BLOCK_SCHEMA`` row in total, read once per task."""

    files: list[str]
    width: int

    @cached_property
    def windows(self) -> _WindowIndex:
        tables = []
        for filesystem, path in map(FileSystem.from_uri, self.files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                tables.append(file.read(use_threads=False))
        arrays = (
            column.combine_chunks().flatten()
            for column in pa.concat_tables(tables).columns
        )
        vocabulary, word_ids, word_offsets, item_ids, item_indices, offsets = arrays
        widths = np.diff(word_offsets.to_numpy())
        patterns = np.full((len(widths), self.width), PADDING, np.int32)
        patterns[np.arange(self.width) >= self.width - widths[:, None]] = (
            word_ids.to_numpy()
        )
        return _WindowIndex(
            vocabulary,
            patterns,
            item_ids.to_pylist(),
            item_indices.to_numpy(),
            offsets.to_numpy(),
        )


def _build_benchmark_blocks(
    benchmark: DataFrame, width: int, block_characters: int
) -> Iterator[_BenchmarkBlock]:
    """Hash partition the benchmark's distinct windows into blocks, yielding at least one."""
    ship_package(benchmark.sparkSession)
    num_blocks = (
        benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    ) // block_characters + 1
    windows_df = _distinct_windows(benchmark, width)
    windows_df = materialize(
        windows_df.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(num_blocks)))
    )
    for block_id in range(num_blocks):
        grouped = windows_df.where(F.col("block") == block_id).groupBy("block")
        yield _BenchmarkBlock(
            materialize(grouped.applyInArrow(_encoded, _BLOCK_SCHEMA)).inputFiles(),
            width,
        )


def _distinct_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct window's ``words`` and the non-null ``item_ids`` that contain it."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    items_df = benchmark.select(
        "item_id", F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("own")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("own") - width + 1, F.lit(1)))
    exploded_df = items_df.where("size(own) > 0").withColumn("start", F.explode(starts))
    grouped = exploded_df.groupBy(F.slice("own", "start", width).alias("words"))
    return grouped.agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))


def _encoded(windows: pa.Table) -> pa.Table:
    """Dictionary-encode the windows' words and item ids into a single ``_BLOCK_SCHEMA`` row."""
    arrays = []
    for name in ("words", "item_ids"):
        values, offsets = unpack_lists(windows[name].combine_chunks())
        encoded = values.dictionary_encode()
        arrays += [encoded.dictionary, encoded.indices, offsets]
    names = ["vocabulary", "numbers", "word_offsets", "item_ids", "holders", "offsets"]
    return pa.table(
        [pack_lists(array, np.array([0, len(array)])) for array in arrays], names
    )


def _merged(
    hit_mask: np.ndarray,
    items: list[set[str]],
    previous_state: pa.StructArray,
    words: WordRanges,
) -> tuple[np.ndarray, list[list[str]]]:
    """Merge this pass's matches with those that ``_pack_hit_state`` saved from previous blocks."""
    previous_hits, previous_items = previous_state.flatten()
    positions, offsets = unpack_lists(previous_hits)
    hit_mask[positions.to_numpy() + words.offsets[offsets_to_segment_ids(offsets)]] = (
        True
    )
    merged_items = [
        new.union(old) for new, old in zip(items, previous_items.to_pylist())
    ]
    return hit_mask, [sorted(ids) for ids in merged_items]


def _pack_hit_state(
    hit_mask: np.ndarray, items: list[list[str]], words: WordRanges
) -> pa.StructArray:
    positions = np.flatnonzero(hit_mask)
    offsets = positions.searchsorted(words.offsets)
    hits = pack_lists(
        positions - words.offsets[offsets_to_segment_ids(offsets)], offsets
    )
    ids = pa.array(items, pa.list_(pa.string()))
    return pa.StructArray.from_arrays([hits, ids], ["hits", "items"])


def _remove_hit_words(
    texts: TextBatch, words: WordRanges, hit_mask: np.ndarray, not_null: pa.Array
) -> dict:
    run_starts, run_ends = runs(hit_mask, words.offsets)
    starts = words.starts[run_starts]
    ends = words.ends[run_ends - 1]
    return {
        "text": pc.if_else(not_null, texts.without(starts, ends).strings(), None),
        "n_words": words.counts,
        "n_hit": segment_sums(hit_mask, words.offsets),
        "removed_spans": texts.spans(starts, ends),
    }
