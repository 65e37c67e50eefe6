"""Language identification by word frequency, with backoff to character n-grams.

Implements the method of Jauhiainen, Lindén and Jauhiainen (2016). A word in any language's
vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known character n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    concat_ranges,
    segment_sums,
)
from cardwarden.llm.tasks import MEGABYTE, Columns, annotate, column, releasing_shuffles
from cardwarden.llm.words import TextBatch, hash_byte_ranges
from cardwarden.operators.joins import lookup_join
from cardwarden.storage.scratch import materialize, materialize_and_clean_up

UNDETERMINED = "und"

# Sentinel n-gram length that denotes whole words.
_WORDS = 0
# Smoothing: a feature unseen in a language is treated as this many times rarer than the rarest one.
_ABSENCE_FACTOR = 10
_ENTRY_COLUMNS = ["lang", "length", "feature", "share"]
# ``sums`` holds a text's total gain per language, followed by its number of known words.
_EVIDENCE_FIELDS = (
    "sums: array<double>, n_words: bigint, has_letter: boolean, deferred: array<string>"
)


@dataclass(frozen=True)
class _FrequencyTable:
    """Sparse table of log frequencies per (feature, language) pair, sorted by feature."""

    features: np.ndarray
    languages: np.ndarray
    # Log frequency minus the smoothed log frequency of an unseen feature.
    gains: np.ndarray

    @classmethod
    def none(cls) -> _FrequencyTable:
        return cls(
            np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.float32)
        )

    def lacks(self, features: np.ndarray) -> np.ndarray:
        return self.features.searchsorted(features) == self.features.searchsorted(
            features, "right"
        )

    def mean_gains(
        self, features: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over known features, and whether it has any."""
        starts = self.features.searchsorted(features)
        counts = self.features.searchsorted(features, "right") - starts
        entry_idx = concat_ranges(starts, counts)
        flat_idx = np.repeat(word_ids, counts) * shape[1] + self.languages[entry_idx]
        totals = np.bincount(flat_idx, self.gains[entry_idx], math.prod(shape)).reshape(
            shape
        )
        n_known = np.bincount(word_ids[counts > 0], minlength=shape[0])
        return totals / np.maximum(n_known, 1)[:, None], n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted ``languages`` and their frequency tables in backoff order.

    ``levels`` holds the common features. Any other features are in the ``rare`` DataFrame.
    """

    languages: list[str]
    levels: dict[int, _FrequencyTable]
    absent_shares: dict[int, float]
    rare: DataFrame | None = None

    def with_entries(self, entries: pa.Table) -> LanguageModel:
        """Return a copy with ``entries`` (rows of ``_ENTRY_COLUMNS``) merged into ``levels``."""
        levels = {}
        lang_names = pa.array(self.languages, pa.string())
        for length, existing in self.levels.items():
            new = entries.filter(pc.equal(entries["length"], length)).sort_by("feature")
            positions = existing.features.searchsorted(new["feature"].to_numpy())
            gains = np.log(new["share"].to_numpy() / self.absent_shares[length])
            levels[length] = _FrequencyTable(
                np.insert(existing.features, positions, new["feature"].to_numpy()),
                np.insert(
                    existing.languages,
                    positions,
                    pc.index_in(new["lang"], lang_names).to_numpy(),
                ),
                np.insert(existing.gains, positions, gains),
            )
        return replace(self, levels=levels)

    def evidence(self, texts: pa.Array, defer_rare: bool) -> pa.StructArray:
        """Compute an ``_EVIDENCE_FIELDS`` struct for each text.

        With ``defer_rare``, uncommon words are listed in ``deferred`` instead of being scored.
        """
        vocabulary, token_ids, offsets = _tokenize_lowercase(texts)
        scorer = (
            replace(self, levels={_WORDS: self.levels[_WORDS]}) if defer_rare else self
        )
        gains, is_known = scorer._word_gains(vocabulary)
        sums = np.column_stack(
            [segment_sums(col[token_ids], offsets) for col in (*gains.T, is_known)]
        )
        deferred_idx = np.flatnonzero(~is_known[token_ids] & defer_rare)
        deferred_words = vocabulary.take(token_ids[deferred_idx])
        fields = {
            "sums": _matrix_to_lists(sums),
            "n_words": pa.array(np.diff(offsets)),
            "has_letter": pc.match_substring_regex(texts, r"\pL").fill_null(False),
            "deferred": pack_lists(deferred_words, deferred_idx.searchsorted(offsets)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def word_sums(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the ``sums`` of a text."""
        return _matrix_to_lists(np.column_stack(self._word_gains(words)))

    def lacking(self, words: pa.Array) -> Columns:
        """Return ``word``, ``length`` and ``feature`` for each feature missing from ``levels``."""
        parts = []
        for length, freq_table in self.levels.items():
            features, word_ids = _features(words, length)
            missing = freq_table.lacks(features)
            parts.append(
                (word_ids[missing], np.full(missing.sum(), length), features[missing])
            )
        word_ids, lengths, features = map(np.concatenate, zip(*parts))
        return {"word": words.take(word_ids), "length": lengths, "feature": features}

    def _word_gains(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        gains = np.zeros((len(vocabulary), len(self.languages)), np.float32, order="F")
        is_known = np.zeros(len(vocabulary), bool)
        for length, freq_table in self.levels.items():
            unscored = np.flatnonzero(~is_known)
            features, word_ids = _features(vocabulary.take(unscored), length)
            shape = (len(unscored), len(self.languages))
            gains[unscored], is_known[unscored] = freq_table.mean_gains(
                features, word_ids, shape
            )
        return gains, is_known


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 4,
    least_share: float = 2e-6,
    max_entries: int = 10**7,
) -> LanguageModel:
    """Train a model by counting the words and character n-grams of ``text`` per ``lang``.

    Words are lowercased runs of letters. No feature is pruned. A feature is common if its relative
    frequency is at least ``least_share`` among some language's words, or among its n-grams of one
    length. Regardless of corpus size, a language therefore contributes at most ``1 / least_share``
    common features of each type. Only common features are collected to the driver, and a
    ``ValueError`` is raised if they have more than ``max_entries`` entries; rare features stay in
    a scratch table. Rows with a null language or no letters are ignored, and duplicate rows are
    counted each time.
    """
    labelled_df = docs.where("lang IS NOT NULL").selectExpr(
        "text", "string(lang) AS lang"
    )
    lengths = [_WORDS, *range(max_ngram_length, 0, -1)]

    def count_features(batch: pa.RecordBatch) -> Columns:
        return _count_features(batch, lengths)

    def compute_frequencies() -> DataFrame:
        schema = "word string, lang string, count bigint"
        words_df = annotate(
            labelled_df, _count_words, schema, (), labelled_df.columns, 8 * MEGABYTE
        )
        words_df = words_df.groupBy("word", "lang").agg(F.sum("count").alias("count"))
        schema = "lang string, length int, feature bigint, count bigint"
        counts_df = annotate(words_df, count_features, schema, (), words_df.columns)
        counts_df = counts_df.groupBy("lang", "length", "feature").agg(
            F.sum("count").alias("count")
        )
        counts_df = materialize(counts_df)
        totals_df = materialize(
            counts_df.groupBy("lang", "length").agg(F.sum("count").alias("total"))
        )
        shares_df = lookup_join(counts_df, totals_df, ["lang", "length"]).selectExpr(
            "lang", "length", "feature", "count / total AS share"
        )
        max_share = F.max("share").over(Window.partitionBy("length", "feature"))
        return shares_df.withColumn("common", max_share >= least_share)

    with releasing_shuffles(docs.sparkSession):
        entries_df = materialize_and_clean_up(docs.sparkSession, compute_frequencies)
    stats = entries_df.groupBy("lang", "length", "common")
    stats = stats.agg(
        F.count("*").alias("size"), F.min("share").alias("rarest")
    ).collect()
    if (size := sum(row.size for row in stats if row.common)) > max_entries:
        raise ValueError(f"the model has {size} entries; raise least_share")
    min_shares = dict.fromkeys(lengths, least_share)
    for row in stats:
        min_shares[row.length] = min(min_shares[row.length], row.rarest)
    model = LanguageModel(
        sorted({row.lang for row in stats}),
        dict.fromkeys(lengths, _FrequencyTable.none()),
        {length: share / _ABSENCE_FACTOR for length, share in min_shares.items()},
        (
            None
            if all(row.common for row in stats)
            else entries_df.where("NOT common").select(_ENTRY_COLUMNS)
        ),
    )
    return model.with_entries(
        entries_df.where("common").select(_ENTRY_COLUMNS).toArrow()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus each row's ``lang_pred`` and a ``score`` from 0 to 1.

    Predictions use the full text and no other column. The score is the probability of the top
    language times the fraction of words with any known feature, so an unseen script scores 0.
    Ties go to the language that sorts first. Texts that are null or have no letters get
    ``UNDETERMINED`` and 0, as do all texts if the model is empty.

    Rows are processed independently, so ids may be null or duplicated, and empty input gives empty
    output. The two output columns replace ``keep`` columns of the same name. If the model has rare
    features, uncommon words are scored by joining against them, and the ``keep`` columns are
    shuffled once.
    """
    spark = docs.sparkSession
    defer_rare = model.rare is not None
    model_bc = spark.sparkContext.broadcast(replace(model, rare=None))
    evidence_col, row_id_col, rare_sums_col = (
        f"{name}_{uuid4().hex}" for name in ("found", "row", "more")
    )
    keep_cols = [name for name in keep if name.lower() not in ("lang_pred", "score")]

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {evidence_col: model_bc.value.evidence(batch["text"], defer_rare)}

    df = annotate(
        docs,
        score_batch,
        f"{evidence_col} struct<{_EVIDENCE_FIELDS}>",
        keep_cols,
        slice_bytes=4 * MEGABYTE,
    )
    evidence = F.col(evidence_col)
    sums = F.col(evidence_col)["sums"]
    if defer_rare:
        indexed_df = materialize(
            df.withColumn(row_id_col, F.monotonically_increasing_id())
        )

        def score_deferred_words() -> DataFrame:
            tokens_df = indexed_df.select(
                row_id_col, F.explode(evidence["deferred"]).alias("word")
            )
            word_sums_df = _rare_word_sums(
                materialize(tokens_df.select("word").distinct()), model.rare, model_bc
            )
            totals = (F.sum(F.col("sums")[i]) for i in range(len(model.languages) + 1))
            scored_df = lookup_join(tokens_df, materialize(word_sums_df), "word")
            return scored_df.groupBy(row_id_col).agg(
                F.array(*totals).alias(rare_sums_col)
            )

        with releasing_shuffles(spark):
            rare_sums_df = materialize_and_clean_up(spark, score_deferred_words)
        df = indexed_df.withColumn(evidence_col, evidence.dropFields("deferred")).join(
            rare_sums_df, row_id_col, "left"
        )
        sums = F.coalesce(F.zip_with(sums, rare_sums_col, lambda x, y: x + y), sums)
    return df.select(
        *map(column, keep_cols), *_prediction_columns(model.languages, evidence, sums)
    )


def _rare_word_sums(
    words_df: DataFrame, rare_df: DataFrame, model_bc: Broadcast
) -> DataFrame:
    """Compute the ``sums`` of each ``word`` using both common and rare features."""

    def find_missing_features(batch: pa.RecordBatch) -> Columns:
        return model_bc.value.lacking(batch["word"])

    def score_words(batch: pa.RecordBatch) -> Columns:
        entries = pa.table(batch["entries"].flatten().flatten(), _ENTRY_COLUMNS)
        entries = entries.group_by(_ENTRY_COLUMNS, use_threads=False).aggregate([])
        return {"sums": model_bc.value.with_entries(entries).word_sums(batch["word"])}

    missing_df = annotate(
        words_df,
        find_missing_features,
        "word string, length int, feature bigint",
        (),
        ["word"],
    )
    by_word = lookup_join(missing_df, rare_df, ["length", "feature"]).groupBy("word")
    words_df = words_df.join(
        by_word.agg(F.collect_list(F.struct(_ENTRY_COLUMNS)).alias("entries")),
        "word",
        "left",
    )
    return annotate(
        words_df, score_words, "sums array<double>", ["word"], ["word", "entries"]
    )


def _prediction_columns(
    languages: Sequence[str], evidence: Column, sums: Column
) -> tuple[Column, Column]:
    if not languages:
        return F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    totals = F.slice(sums, 1, len(languages))
    n_words = F.greatest(evidence["n_words"], F.lit(1))
    max_total = F.array_max(totals)
    best_lang = F.get(
        F.lit(list(languages)), (F.array_position(totals, max_total) - 1).cast("int")
    )
    # Words aren't independent, so evidence is assumed to grow with the square root of the count.
    odds = F.transform(
        totals, lambda total: F.exp((total - max_total) / F.sqrt(n_words))
    )
    score = (
        sums[len(languages)]
        / n_words
        / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    )
    return (
        F.when(evidence["has_letter"], best_lang)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(evidence["has_letter"], score).otherwise(0.0).alias("score"),
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pack_lists(matrix.astype(np.float64).ravel(), offsets)


def _tokenize_lowercase(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's vocabulary index, and each text's token offset."""
    texts = TextBatch.of(strings).lowered()
    words = texts.words(texts.letter_marks())
    vocabulary, token_ids = words.vocabulary()
    return pc.utf8_lower(vocabulary), token_ids, words.offsets


def _features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words or their space-padded n-grams, and each hash's word index."""
    texts = TextBatch.of(words)
    if length == _WORDS:
        hashes = hash_byte_ranges(texts.raw, texts.offsets[:-1], texts.offsets[1:])
        return hashes.view(np.int64), np.arange(len(texts))
    padded = np.insert(texts.data, np.repeat(texts.offsets, 2)[1:-1], ord(" "))
    char_starts = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
    offsets = char_starts.searchsorted(texts.offsets + 2 * np.arange(len(texts) + 1))
    # Skip the padding for unigrams, since a lone space carries no information.
    margin = int(length == 1)
    counts = np.maximum(np.diff(offsets) - 2 * margin - length + 1, 0)
    starts = concat_ranges(offsets[:-1] + margin, counts)
    hashes = hash_byte_ranges(
        padded.tobytes(), char_starts[starts], char_starts[starts + length]
    )
    return hashes.view(np.int64), offsets_to_segment_ids(lengths_to_offsets(counts))


def _count_words(batch: pa.RecordBatch) -> Columns:
    vocabulary, token_ids, offsets = _tokenize_lowercase(batch["text"])
    labels = batch["lang"].dictionary_encode()
    keys = (
        np.repeat(labels.indices.to_numpy().astype(np.int64) << 32, np.diff(offsets))
        | token_ids
    )
    keys, counts = np.unique(keys, return_counts=True)
    languages, word_ids = np.divmod(keys, 2**32)
    languages = labels.dictionary.take(languages)
    return {"word": vocabulary.take(word_ids), "lang": languages, "count": counts}


def _count_features(batch: pa.RecordBatch, lengths: Sequence[int]) -> Columns:
    labels = batch["lang"].dictionary_encode()
    tables = []
    for length in lengths:
        features, word_ids = _features(batch["word"], length)
        feature_columns = {
            "label": labels.indices.take(word_ids),
            "length": np.full(len(word_ids), length, np.int32),
            "feature": features,
            "count": batch["count"].take(word_ids),
        }
        tables.append(pa.table(feature_columns))
    groups = pa.concat_tables(tables).group_by(
        ["label", "length", "feature"], use_threads=False
    )
    sums = groups.aggregate([("count", "sum")])
    columns = {name: sums[name].combine_chunks() for name in sums.column_names}
    languages = labels.dictionary.take(columns["label"])
    return columns | {"lang": languages, "count": columns["count_sum"]}
