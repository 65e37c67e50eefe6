"""Deduplicate passages by removing sentence spans and word windows seen earlier in the corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    coverage_mask,
    offsets_to_segment_ids,
    runs,
    salt_hashes,
    segment_sums,
    unpack_lists,
)
from cardwarden.llm.repeats import (
    build_id_filter,
    find_non_first_occurrences,
    find_repeated_hashes,
)
from cardwarden.llm.tasks import MEGABYTE, Columns, annotate, releasing_shuffles
from cardwarden.llm.words import (
    NOT_SPACE,
    SPANS_TYPE,
    TextBatch,
    WordRanges,
    byte_class,
    hash_sequences,
)
from cardwarden.operators.joins import lookup_join
from cardwarden.storage.scratch import materialize, materialize_and_clean_up

_SENTENCE_TERMINATORS = np.frombuffer(byte_class(rb"[.!?]"), bool)
_CLOSING_PUNCTUATION = np.frombuffer(byte_class(rb"""["')\]]"""), bool)
# Sized to yield about a million spans per hash range, and fewer minimizers.
_TEXT_BYTES_PER_SPAN_RANGE = 48 * MEGABYTE
# Sized to yield about a million windows per hash range, since every word starts a window.
_TEXT_BYTES_PER_WINDOW_RANGE = 8 * MEGABYTE
_RESULT_SCHEMA = f"text string, n_sentences bigint, n_removed_sentences bigint, removed_spans {SPANS_TYPE}"


@dataclass(frozen=True)
class SpanLength:
    """Length settings for sentence spans and word windows.

    A span normally contains ``sentences`` sentences. It is extended until it has ``least_words``
    words, because short spans repeat by chance, and takes no more sentences once it has
    ``enough_words``. A window is any ``window_words`` consecutive words, regardless of sentence
    boundaries.
    """

    sentences: int = 3
    least_words: int = 20
    enough_words: int = 30
    window_words: int = 51


def remove_repeated_spans(
    docs: DataFrame,
    length: SpanLength = SpanLength(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove from each row's ``text`` the words covered by a previously seen span or window.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally
    followed by a closing quote or bracket. Every sentence starts one span and ends one, and every
    word starts a window. A duplicate passage at least one window long is therefore removed in
    full, while in a shorter one only complete spans are removed. Spans and windows are compared
    by a 64-bit hash of their words, ignoring whitespace and ASCII case. The first occurrence is
    the earliest one in the document with the smallest ``doc_id``.

    The output has the ``keep`` columns plus ``text``, ``n_sentences``, ``n_removed_sentences``
    (sentences removed entirely) and ``removed_spans``, which replace any ``keep`` columns of the
    same name. Null and empty texts are unchanged, and long texts are not truncated. Rows with the
    same ID are not deduplicated against each other, and a row with a null ID is compared only
    with itself. Empty input gives empty output.
    """
    spark = docs.sparkSession
    duplicates_col = f"lost_{uuid4().hex}"

    def hash_spans(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        spans = _Spans(texts, length)
        return _deduplicate_per_text(spans.hashes, spans.rows)

    def compute_minimizers(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(texts.lowered().words(NOT_SPACE), length.window_words)
        return _deduplicate_per_text(*windows.seeds())

    def hash_windows(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(texts.lowered().words(NOT_SPACE), length.window_words)
        return _deduplicate_per_text(windows.hashes(), windows.rows)

    def find_duplicate_hashes() -> DataFrame:
        # Equal windows have equal minimizers, so only documents sharing one need to shuffle their windows.
        repeated_minimizers = find_repeated_hashes(
            docs, compute_minimizers, _TEXT_BYTES_PER_SPAN_RANGE
        )
        candidate_filter = build_id_filter(
            materialize(repeated_minimizers.select("doc_id").distinct())
        )
        spans = materialize(
            find_non_first_occurrences(docs, hash_spans, _TEXT_BYTES_PER_SPAN_RANGE)
        )
        windows = materialize(
            find_non_first_occurrences(
                docs, hash_windows, _TEXT_BYTES_PER_WINDOW_RANGE, candidate_filter
            )
        )
        return (
            spans.union(windows)
            .groupBy("doc_id")
            .agg(F.collect_set("hash").alias(duplicates_col))
        )

    def remove_duplicates(batch: pa.RecordBatch) -> Columns:
        return _Spans(TextBatch.of(batch["text"]), length).cut(
            batch[duplicates_col], batch["text"].is_valid()
        )

    with releasing_shuffles(spark):
        duplicates = materialize_and_clean_up(spark, find_duplicate_hashes)
    return annotate(
        docs.join(duplicates, "doc_id", "left"),
        remove_duplicates,
        _RESULT_SCHEMA,
        keep,
        reads=["text", duplicates_col],
    )


def _first_occurrences_per_text(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(salt_hashes(hashes, rows), return_index=True)[1]] = True
    return is_first


def _deduplicate_per_text(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = _first_occurrences_per_text(hashes, rows)
    return hashes[is_first], rows[is_first]


class _Windows:
    """Sliding windows of ``width`` words within each text, stored as start word and row indices."""

    def __init__(self, words: WordRanges, width: int) -> None:
        self.words, self.width = words, width
        rows = offsets_to_segment_ids(words.offsets)
        self.starts = np.flatnonzero(
            np.arange(len(words)) + width <= words.offsets[rows + 1]
        )
        self.rows = rows[self.starts]

    def hashes(self) -> np.ndarray:
        return hash_sequences(
            self.words.hashes(), self.starts, self.starts + self.width
        )

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimizer (its smallest half-width n-gram hash) and row index.

        Equal windows have equal minimizers. So do most adjacent windows, for which the minimizer
        is returned only once.
        """
        ngram_size = (self.width + 1) // 2
        starts = np.arange(len(self.words) - ngram_size + 1)
        min_hashes = hash_sequences(self.words.hashes(), starts, starts + ngram_size)
        n_compared = 1
        ngrams_per_window = self.width - ngram_size + 1
        while n_compared < ngrams_per_window:
            step = min(n_compared, ngrams_per_window - n_compared)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_compared = n_compared + step
        minimizers = min_hashes[self.starts]
        is_new = np.ones(len(self.starts), bool)
        is_new[1:] = (minimizers[1:] != minimizers[:-1]) | (
            self.rows[1:] != self.rows[:-1]
        )
        return minimizers[is_new], self.rows[is_new]


class _Spans:
    """The sentences and spans of a batch of texts. Sentence indices run across the whole batch."""

    def __init__(self, texts: TextBatch, length: SpanLength) -> None:
        self.texts = texts
        self.words = texts.lowered().words(NOT_SPACE)
        self.window_words = length.window_words
        words, data = self.words, texts.data
        self.opens_line = np.zeros(len(words) + 1, bool)
        self.opens_line[
            words.starts.searchsorted(np.flatnonzero(data == ord("\n")))
        ] = True
        self.opens_line[words.offsets] = True
        last_byte = data[words.ends - 1]
        second_last_byte = data[np.maximum(words.ends - 2, words.starts)]
        is_sentence_start = self.opens_line.copy()
        is_sentence_start[1:] |= (
            _SENTENCE_TERMINATORS[last_byte]
            | _CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[second_last_byte]
        )
        self.first_words = np.flatnonzero(is_sentence_start)
        self.offsets = self.first_words.searchsorted(words.offsets)

        self.starts, self.ends, self.rows = self._shortest_runs(length)
        self.hashes = hash_sequences(
            words.hashes(), self.first_words[self.starts], self.first_words[self.ends]
        )

    def _shortest_runs(
        self, length: SpanLength
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and row of the shortest span from and to each sentence boundary."""
        first_words = self.first_words
        boundaries = np.arange(len(first_words))
        word_limits = (length.least_words, length.enough_words)
        min_ends, max_ends = (
            first_words.searchsorted(first_words + limit) for limit in word_limits
        )
        max_starts, min_starts = (
            first_words.searchsorted(first_words - limit, "right") - 1
            for limit in word_limits
        )
        starts = np.concatenate(
            (boundaries, np.clip(boundaries - length.sentences, min_starts, max_starts))
        )
        ends = np.concatenate(
            (np.clip(boundaries + length.sentences, min_ends, max_ends), boundaries)
        )
        in_bounds = (starts >= 0) & (ends < len(first_words))
        starts, ends = np.divmod(
            np.unique((starts * len(first_words) + ends)[in_bounds]), len(first_words)
        )
        rows = offsets_to_segment_ids(self.offsets)[starts]
        within_text = ends <= self.offsets[rows + 1]
        return starts[within_text], ends[within_text], rows[within_text]

    def cut(self, duplicate_hashes: pa.Array, is_not_null: pa.Array) -> Columns:
        """Remove spans and windows that repeat within a text or are in its ``duplicate_hashes``."""
        flat_hashes, offsets = unpack_lists(duplicate_hashes)
        duplicate_keys = salt_hashes(
            flat_hashes.to_numpy().view(np.uint64), offsets_to_segment_ids(offsets)
        )

        def is_duplicate(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
            in_earlier_doc = pc.is_in(
                pa.array(salt_hashes(hashes, rows)), pa.array(duplicate_keys)
            )
            return ~_first_occurrences_per_text(hashes, rows) | in_earlier_doc.to_numpy(
                zero_copy_only=False
            )

        words = self.words
        first_words = self.first_words
        span_mask = is_duplicate(self.hashes, self.rows)
        is_removed = coverage_mask(
            first_words[self.starts[span_mask]],
            first_words[self.ends[span_mask]],
            len(words),
        )
        windows = _Windows(words, self.window_words)
        window_starts = windows.starts[is_duplicate(windows.hashes(), windows.rows)]
        is_removed |= coverage_mask(
            window_starts, window_starts + windows.width, len(words)
        )
        starts, ends = self._byte_ranges(*runs(is_removed, words.offsets))
        return {
            "text": pc.if_else(
                is_not_null, self.texts.without(starts, ends).strings(), None
            ),
            "n_sentences": np.diff(self.offsets),
            "n_removed_sentences": segment_sums(
                segment_sums(~is_removed, first_words) == 0, self.offsets
            ),
            "removed_spans": self.texts.spans(starts, ends),
        }

    def _byte_ranges(
        self, run_starts: np.ndarray, run_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map word runs to byte ranges, adding whitespace on the side that preserves a line break."""
        words = self.words
        rows = self.words.offsets.searchsorted(run_starts, "right") - 1
        include_leading_space = self.opens_line[run_ends] & (
            run_starts > words.offsets[rows]
        )
        next_starts = np.append(words.starts, len(words.raw))[run_ends]
        next_starts = np.minimum(next_starts, self.texts.offsets[rows + 1])
        return (
            np.where(
                include_leading_space,
                words.ends[run_starts - 1],
                words.starts[run_starts],
            ),
            np.where(include_leading_space, words.ends[run_ends - 1], next_starts),
        )
