"""Licence detection: classify paragraphs by licence family, then confirm by template matching."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import licence_notices
from cardwarden.llm.arrays import mix64, offsets_to_segment_ids, softmax, segment_sums
from cardwarden.llm.licence_notices import HARD_NEGATIVES, UNKNOWN
from cardwarden.llm.optimizer import Adam
from cardwarden.llm.tasks import Columns, annotate, bounded_sample
from cardwarden.llm.words import WORD_CHARACTERS, TextBatch, WordRanges

# A (licence family, text) pair.
Example = tuple[str, str]

_VARIANTS_PER_FAMILY = 160
_HELD_OUT_SHARE = 0.25
_UPDATES, _RATE, _WEIGHT_DECAY = 120, 0.3, 1e-5
_FILTER_BITS = 20
# In template alignment, a matching bigram scores 1 and any other bigram incurs this penalty.
_GAP_PENALTY = 0.25
_FINDING_FIELDS = "paragraph: int, family: string, probability: double, template: string, coverage: double"


class LicenceModel:
    """Multinomial logistic regression on the word unigrams and bigrams of a paragraph.

    Features are limited to n-grams from the templates, so the model is small and skips most of a
    paragraph. ``families[0]`` is ``UNKNOWN``, the class for text with no recognised notice.
    """

    def __init__(self, templates: Sequence[Example]) -> None:
        self.families = [UNKNOWN, *sorted({family for family, _ in templates})]
        self._templates = [
            (family, text, _word_bigrams(text)) for family, text in templates
        ]
        self._features = np.unique(
            _ngram_hashes(_to_texts([text for _, text in templates]))[0]
        )
        self._screen = np.zeros(2**_FILTER_BITS, bool)
        self._screen[self._features >> (64 - _FILTER_BITS)] = True
        self._weights = np.zeros((len(self._features), len(self.families)))
        self._bias = np.zeros(len(self.families))
        self.aligner = _TemplateAligner([text for _, text in templates])

    def probabilities(self, paragraphs: TextBatch) -> np.ndarray:
        """Return calibrated probabilities over ``families`` for each paragraph."""
        return softmax(self._logits(self._present(paragraphs)))

    def closest_template(
        self, text: str, family: str | None = None
    ) -> tuple[float, str]:
        """Return ``(coverage, template)`` for the template with the highest bigram coverage."""
        text_bigrams = _word_bigrams(text)
        coverage, _, template = max(
            (len(bigrams & text_bigrams) / len(bigrams), len(bigrams), template)
            for template_family, template, bigrams in self._templates
            if family in (None, template_family)
        )
        return coverage, template

    def fit(self, examples: Sequence[Example]) -> None:
        inputs, targets = self._encoded(examples)
        row_ids = offsets_to_segment_ids(inputs.offsets)
        feature_order = np.argsort(inputs.features)
        feature_offsets = inputs.features[feature_order].searchsorted(
            range(len(self._features) + 1)
        )
        optimizer = Adam({"weights": self._weights, "bias": self._bias})
        for step in range(_UPDATES):
            errors = (softmax(self._logits(inputs)) - targets) / len(examples)
            gradient = segment_sums(errors[row_ids[feature_order]], feature_offsets)
            gradients = {
                "weights": gradient + _WEIGHT_DECAY * self._weights,
                "bias": errors.sum(0),
            }
            optimizer.step(gradients, _RATE * (1 - step / _UPDATES))

    def calibrate(self, held_out: Sequence[Example]) -> None:
        """Grid-search a logit scale and an ``UNKNOWN`` shift to minimise held-out log loss."""
        inputs, targets = self._encoded(held_out)
        logits = self._logits(inputs)
        is_unknown = np.arange(len(self.families)) == 0

        def log_loss(params: tuple[float, float]) -> float:
            probs = softmax(logits * params[0] + is_unknown * params[1])
            return -np.log(probs[targets] + 1e-12).mean()

        scales = np.geomspace(0.25, 2, 13)
        shifts = np.linspace(-3, 3, 13)
        scale, shift = min(
            ((scale, shift) for scale in scales for shift in shifts), key=log_loss
        )
        self._weights, self._bias = (
            self._weights * scale,
            self._bias * scale + is_unknown * shift,
        )

    def _encoded(self, examples: Sequence[Example]) -> tuple[_SparseRows, np.ndarray]:
        families, texts = zip(*examples)
        return (
            self._present(_to_texts(texts)),
            np.array(families)[:, None] == self.families,
        )

    def _present(self, paragraphs: TextBatch) -> _SparseRows:
        hashes, row_ids = _ngram_hashes(paragraphs)
        candidates = np.flatnonzero(
            self._screen[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        hashes = hashes[candidates]
        row_ids = row_ids[candidates]
        n_features = len(self._features)
        features = np.minimum(self._features.searchsorted(hashes), n_features - 1)
        flat_idx = np.sort(
            (row_ids * n_features + features)[self._features[features] == hashes]
        )
        row_ids, features = np.divmod(
            flat_idx[np.diff(flat_idx, prepend=-1) > 0], n_features
        )
        return _SparseRows(
            features, row_ids.searchsorted(np.arange(len(paragraphs) + 1))
        )

    def _logits(self, inputs: _SparseRows) -> np.ndarray:
        return segment_sums(self._weights[inputs.features], inputs.offsets) + self._bias


@dataclass(frozen=True)
class _SparseRows:
    features: np.ndarray
    offsets: np.ndarray


class _TemplateAligner:
    """Finds spans of text that align with a template, regardless of line breaks."""

    def __init__(self, templates: Sequence[str]) -> None:
        words = _to_texts(templates).lowered().words(WORD_CHARACTERS)
        hashes, positions = _bigram_hashes(words)
        self._pairs, bigram_ids = np.unique(hashes, return_inverse=True)
        # For each template, map every distinct bigram to its rank by first occurrence.
        self._ranks = [
            {
                bigram: rank
                for rank, bigram in enumerate(
                    dict.fromkeys(bigram_ids[start:end].tolist())
                )
            }
            for start, end in pairwise(positions.searchsorted(words.offsets))
        ]
        self._holds = np.zeros((len(self._pairs), len(templates)), bool)
        self._holds[bigram_ids, offsets_to_segment_ids(words.offsets)[positions]] = True

    def excerpts(
        self, texts: TextBatch, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield disjoint byte ranges matching ``min_coverage`` of a template's bigrams in order."""
        words = texts.lowered().words(WORD_CHARACTERS)
        hashes, positions = _bigram_hashes(words)
        bigram_ids = (
            pc.index_in(pa.array(hashes), pa.array(self._pairs))
            .fill_null(-1)
            .to_numpy()
        )
        bigram_ids, positions = bigram_ids[bigram_ids >= 0], positions[bigram_ids >= 0]
        template_sizes = np.maximum(self._holds.sum(axis=0), 1)
        for start, end in pairwise(np.unique(positions.searchsorted(words.offsets))):
            doc_bigrams = bigram_ids[start:end]
            doc_positions = positions[start:end]
            chains = []
            coverages = self._holds[np.unique(doc_bigrams)].sum(axis=0) / template_sizes
            for template_id in np.flatnonzero(coverages >= min_coverage):
                mask = self._holds[doc_bigrams, template_id]
                ranks = self._ranks[template_id]
                hits = list(
                    zip(
                        doc_positions[mask].tolist(),
                        map(ranks.get, doc_bigrams[mask].tolist()),
                    )
                )
                chains += _find_alignment_chains(hits, len(ranks), min_coverage)
            covered: set[int] = set()
            for _, _, first, last in sorted(chains, reverse=True):
                if covered.isdisjoint(range(first, last + 2)):
                    covered.update(range(first, last + 2))
                    yield words.starts[first], words.ends[last + 1]


def _find_alignment_chains(
    hits: Sequence[tuple[int, int]], template_size: int, min_coverage: float
) -> Iterator[tuple[float, float, int, int]]:
    """Run local alignment over ``hits``, the (text position, template rank) of each shared bigram.

    Yields the score, coverage, first position and last position of the best chain ending at each
    hit, if that chain reaches ``min_coverage``.
    """
    best_chains: list[tuple[float, int, int]] = []
    for position, rank in hits:
        chain = (1.0, 1, position)
        for prev in reversed(range(len(best_chains))):
            gap_cost = _GAP_PENALTY * (position - hits[prev][0] - 1)
            # No chain can score enough to offset this gap or any wider one.
            if gap_cost >= template_size:
                break
            if hits[prev][1] < rank:
                score, count, first = best_chains[prev]
                chain = max(chain, (score + 1 - gap_cost, count + 1, first))
        best_chains.append(chain)
        if chain[1] / template_size >= min_coverage:
            yield chain[0], chain[1] / template_size, chain[2], position


def train_licence_model(
    docs: DataFrame,
    extra_templates: Sequence[Example] = (),
    sample_size: int = 400,
    max_text_bytes: int = 2**16,
    seed: int = 0,
) -> LicenceModel:
    """Fit and calibrate a model on the built-in templates and ``extra_templates``.

    Positive examples are templates augmented with word substitutions and surrounding text. The
    unknown class is trained on hard negatives and on up to four paragraphs from each document in a
    sample of ``docs``: at most ``sample_size`` documents of at most ``max_text_bytes`` bytes each.
    Sampled paragraphs that resemble a template are excluded. A quarter of the examples are held
    out for calibration.
    """
    rng = random.Random(seed)
    templates = [*licence_notices.builtin_templates(), *extra_templates]
    model = LicenceModel(templates)
    candidates_df = docs.where(F.octet_length("text") <= max_text_bytes)
    paragraphs = [
        paragraph
        for text in bounded_sample(candidates_df, "text", sample_size, seed)
        for paragraph in dict.fromkeys(rng.choices(text.split("\n"), k=4))
        if model.closest_template(paragraph)[0] < 0.5
    ]
    noise_words = " ".join(paragraphs + HARD_NEGATIVES).split()
    examples = [(UNKNOWN, paragraph) for paragraph in paragraphs]
    examples += [(UNKNOWN, "")] * _VARIANTS_PER_FAMILY
    for family in model.families:
        base_texts = [
            text for label, text in templates if label == family
        ] or HARD_NEGATIVES
        for base_text in rng.choices(base_texts, k=_VARIANTS_PER_FAMILY):
            examples.append((family, _augment_template(base_text, noise_words, rng)))
    rng.shuffle(examples)
    n_held_out = int(len(examples) * _HELD_OUT_SHARE)
    model.fit(examples[n_held_out:] + templates)
    model.calibrate(examples[:n_held_out])
    return model


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_coverage: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus the licence notices detected in each row's full ``text``.

    Each line is treated as a paragraph. ``findings`` lists those whose predicted family isn't
    unknown: the zero-based ``paragraph`` index, the ``family`` and its ``probability``, that
    family's closest ``template``, and the ``coverage`` of the template's bigrams. A finding is
    confirmed if its coverage is at least ``min_coverage``. ``licenses`` holds the sorted families
    of the confirmed findings. ``license`` and ``probability`` come from the most probable of them,
    with ties going to the earliest; if there is none, they are ``UNKNOWN`` and null. The output
    columns replace ``keep`` columns of the same name.

    A notice may span several lines or share a line with other notices, so the full text is also
    aligned against the templates of all families, and each matching span is classified separately.
    Confirmed spans are reported on the line where they start, with one finding per family.

    No shuffle is needed and rows are processed independently, so ids may be null or duplicated.
    Null or empty texts have no findings, and empty input gives empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        findings = _find_notices(
            model_bc.value, TextBatch.of(batch["text"]), min_coverage
        )
        confirmed = [
            [f for f in row if f["coverage"] >= min_coverage] for row in findings
        ]
        top_findings = [
            max(row, key=lambda f: f["probability"], default={}) for row in confirmed
        ]
        return {
            "license": [f.get("family", UNKNOWN) for f in top_findings],
            "probability": [f.get("probability") for f in top_findings],
            "licenses": [sorted({f["family"] for f in row}) for row in confirmed],
            "findings": findings,
        }

    schema = "license string, probability double, licenses array<string>"
    return annotate(
        docs, scan_batch, f"{schema}, findings array<struct<{_FINDING_FIELDS}>>", keep
    )


def _find_notices(
    model: LicenceModel, texts: TextBatch, min_coverage: float
) -> list[list[dict]]:
    lines, offsets = texts.split_before(np.roll(texts.data == ord("\n"), 1))
    line_findings = dict(_classify_passages(model, lines))
    span_findings = []
    spans = sorted(model.aligner.excerpts(texts, min_coverage))
    span_texts = TextBatch.of(
        pa.array([texts.raw[start:end] for start, end in spans], pa.binary())
    )
    for idx, finding in _classify_passages(model, span_texts):
        if finding["coverage"] >= min_coverage:
            start, end = spans[idx]
            first_line, last_line = (
                lines.offsets.searchsorted([start, end - 1], "right") - 1
            )
            span_findings.append((first_line, finding))
            # A line containing only part of a notice may be misclassified as another family.
            for line in (
                range(first_line, last_line + 1) if first_line < last_line else ()
            ):
                line_findings.pop(line, None)

    deduplicated: dict[tuple[int, str], dict] = {}
    for line, finding in [*line_findings.items(), *span_findings]:
        if (
            deduplicated.setdefault((line, finding["family"]), finding)["coverage"]
            < min_coverage
        ):
            deduplicated[line, finding["family"]] = finding
    row_ids = offsets_to_segment_ids(offsets)
    findings: list[list[dict]] = [[] for _ in range(len(texts))]
    for (line, _), finding in sorted(deduplicated.items(), key=lambda item: item[0][0]):
        findings[row_ids[line]].append(
            {"paragraph": line - offsets[row_ids[line]]} | finding
        )
    return findings


def _classify_passages(
    model: LicenceModel, passages: TextBatch
) -> Iterator[tuple[int, dict]]:
    """Yield ``(index, finding)`` for each passage whose predicted family isn't unknown."""
    probs = model.probabilities(passages)
    strings = passages.strings()
    for idx in np.flatnonzero(probs.argmax(axis=1)):
        family = model.families[probs[idx].argmax()]
        coverage, template = model.closest_template(strings[idx].as_py(), family)
        finding = {"family": family, "probability": probs[idx].max()}
        yield idx, finding | {"template": template, "coverage": coverage}


def _bigram_hashes(words: WordRanges) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word bigram and the index of its first word."""
    unigrams = words.hashes()
    row_ids = offsets_to_segment_ids(words.offsets)
    positions = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    return mix64(unigrams[positions]) + unigrams[positions + 1], positions


def _ngram_hashes(paragraphs: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and paragraph index of each word unigram and bigram."""
    words = paragraphs.lowered().words(WORD_CHARACTERS)
    unigrams = words.hashes()
    row_ids = offsets_to_segment_ids(words.offsets)
    same_row = row_ids[1:] == row_ids[:-1]
    bigrams = (mix64(unigrams[:-1]) + unigrams[1:])[same_row]
    return np.concatenate((unigrams, bigrams)), np.concatenate(
        (row_ids, row_ids[1:][same_row])
    )


def _word_bigrams(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(pairwise(words)) or {tuple(words)}


def _to_texts(strings: Sequence[str]) -> TextBatch:
    return TextBatch.of(pa.array(strings, pa.string()))


def _augment_template(
    template: str, noise_words: Sequence[str], rng: random.Random
) -> str:
    """Randomly replace a few words of a template and optionally surround it with noise words."""
    words = [
        rng.choice(noise_words) if rng.random() < 0.02 else word
        for word in template.split()
    ]
    prefix, suffix = (
        rng.choices(noise_words, k=rng.choice([0, 0, 4, 40])) for _ in range(2)
    )
    return " ".join([*prefix, *words, *suffix])
