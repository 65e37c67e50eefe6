"""Count tokens under a unigram model without materializing them.

A pre-token's best segmentation comes from a forward pass over its bytes, and the scores at any
position depend only on the preceding bytes. The distinct pre-tokens of many documents are
therefore inserted into a trie, each node is scored once, and a pre-token's token count is read
from its terminal node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cardwarden.llm.arrays import concat_ranges, segment_sums
from cardwarden.llm.tasks import MEGABYTE, Columns, annotate
from cardwarden.llm.words import TextBatch

# SentencePiece's whitespace symbol, and its log-probability penalty for unknown characters.
_SPACE_SYMBOL, _FALLBACK_PENALTY = "▁", 10.0
# The rank shift in the Zipf-Mandelbrot law.
_RANK_SHIFT = 2.7
# Log probabilities are quantized to multiples of this, so that sums and ties are exact.
_RESOLUTION = 2.0**-20
# One vectorized trie level costs about as much as one scalar step for this many pre-tokens.
_FEW_PRE_TOKENS = 32
# Up to this depth the trie is cheap, regardless of how few pre-tokens reach it.
_CHEAP_DEPTH = 1024
_RESULT_SCHEMA = (
    "n_pre_tokens bigint, n_tokens bigint, best_log_prob double, log_prob double"
)


class UnigramModel:
    """A vocabulary of pieces with log probabilities, and a low-probability byte fallback."""

    def __init__(self, log_probs: Mapping[str, float]) -> None:
        fallback_score = min(log_probs.values(), default=0.0) - _FALLBACK_PENALTY
        vocab = {piece.encode(): score for piece, score in log_probs.items() if piece}
        self.pieces = {
            piece: round(score / _RESOLUTION) * _RESOLUTION
            for piece, score in (
                {bytes([byte]): fallback_score for byte in range(256)} | vocab
            ).items()
        }
        # Build the vocabulary trie. States are numbered breadth-first, so the edges are sorted.
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(sorted_prefixes)}
        self._edges = np.array(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes[1:]]
        )
        self._prefix_scores = {
            prefix: self.pieces.get(prefix) for prefix in sorted_prefixes
        }
        self._scores = np.array(
            [self.pieces.get(prefix, -np.inf) for prefix in sorted_prefixes]
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file.

        A unigram model's scores are already log probabilities. A BPE model's scores are only
        ranks, which are converted to probabilities with Zipf's law; token counts then only
        approximate those of the BPE model.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        piece_ids = [
            piece_id
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        scores = np.array(model.get_score(piece_ids))
        if np.all(scores == scores.round()):
            weights = 1 / (np.arange(1, len(scores) + 1) + _RANK_SHIFT)
            scores = np.log(weights / weights.sum())
        pieces = [
            piece.replace(_SPACE_SYMBOL, " ") for piece in model.id_to_piece(piece_ids)
        ]
        return cls(dict(zip(pieces, scores.tolist())))

    def forward(self, pre_tokens: TextBatch) -> np.ndarray:
        """Score each pre-token, returning three rows: token count, best and total log probability."""
        results = np.zeros((3, len(pre_tokens)))
        lengths = np.diff(pre_tokens.offsets)
        is_long = lengths > np.sort(lengths)[:-_FEW_PRE_TOKENS].max(
            initial=_CHEAP_DEPTH
        )
        for index in np.flatnonzero(is_long):
            start, end = pre_tokens.offsets[index : index + 2]
            results[:, index] = self._forward_alone(pre_tokens.raw[start:end])
        node_scores = np.zeros((3, 1))
        matches = _PartialMatches.none()
        for parents, last_bytes, ended_indices, terminals in _build_trie_levels(
            pre_tokens, ~is_long
        ):
            matches = self._extended(
                matches.with_starts_at(node_scores), parents, last_bytes
            )
            node_scores = matches.node_scores(self._scores, len(parents))
            results[:, ended_indices] = node_scores[:, terminals]
        return results

    def _forward_alone(self, pre_token: bytes) -> tuple[int, float, float]:
        """Score one pre-token with a scalar forward pass that stores only the frontier positions."""
        frontier = {0: (0, 0.0, 0.0)}
        for start in range(len(pre_token)):
            n_tokens, best, total = frontier.pop(start)
            for end in range(start + 1, len(pre_token) + 1):
                if (prefix := pre_token[start:end]) not in self._prefix_scores:
                    break
                if (score := self._prefix_scores[prefix]) is not None:
                    candidate = (n_tokens + 1, best + score, total + score)
                    frontier[end] = (
                        _merge_forward_scores(frontier[end], candidate)
                        if end in frontier
                        else candidate
                    )
        return frontier[len(pre_token)]

    def _extended(
        self, matches: _PartialMatches, parents: np.ndarray, last_bytes: np.ndarray
    ) -> _PartialMatches:
        """Propagate each node's partial matches to the children whose byte extends them."""
        child_counts = np.bincount(parents, minlength=matches.nodes.max() + 1)
        counts = child_counts[matches.nodes]
        children = concat_ranges(
            (child_counts.cumsum() - child_counts)[matches.nodes], counts
        )
        match_indices = np.repeat(np.arange(len(counts)), counts)
        edge_keys = matches.states[match_indices] * 256 + last_bytes[children]
        edge_indices = np.minimum(
            self._edges.searchsorted(edge_keys), len(self._edges) - 1
        )
        found = np.flatnonzero(self._edges[edge_indices] == edge_keys)
        return _PartialMatches(
            children[found],
            edge_indices[found] + 1,
            matches.before[:, match_indices[found]],
        )


@dataclass(frozen=True)
class _PartialMatches:
    """Partially matched pieces at one level of the pre-token trie.

    For each match, ``nodes`` holds its node at this level, ``states`` its state in the
    vocabulary trie, and ``before`` the three forward scores of the node where it started.
    """

    nodes: np.ndarray
    states: np.ndarray
    before: np.ndarray

    @classmethod
    def none(cls) -> _PartialMatches:
        return cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty((3, 0)))

    def with_starts_at(self, scores: np.ndarray) -> _PartialMatches:
        nodes = np.arange(scores.shape[1])
        states = np.append(self.states, np.zeros_like(nodes))
        return _PartialMatches(
            np.append(self.nodes, nodes), states, np.hstack((self.before, scores))
        )

    def node_scores(self, piece_scores: np.ndarray, node_count: int) -> np.ndarray:
        """Compute each node's forward scores from the complete pieces that end at it."""
        complete = np.flatnonzero(np.isfinite(piece_scores[self.states]))
        nodes = self.nodes[complete]
        match_scores = piece_scores[self.states[complete]]
        n_tokens, best, total = self.before[:, complete]
        best = best + match_scores
        total = total + match_scores
        node_best = np.full(node_count, -np.inf)
        node_tokens = np.full(node_count, np.inf)
        np.maximum.at(node_best, nodes, best)
        np.minimum.at(
            node_tokens, nodes, np.where(best == node_best[nodes], n_tokens + 1, np.inf)
        )
        # Shift log-sum-exp by the max total; shifting by the best would overflow deep in the trie.
        max_total = np.full(node_count, -np.inf)
        np.maximum.at(max_total, nodes, total)
        sum_exp = np.bincount(nodes, np.exp(total - max_total[nodes]), node_count)
        return np.stack((node_tokens, node_best, max_total + np.log(sum_exp)))


def count_tokens(
    docs: DataFrame, model: UnigramModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns with the token count and likelihood of each row's full ``text``.

    As in SentencePiece, each text is prefixed with a space. A pre-token is a run of spaces plus
    everything up to the next space, with no length limit.
    ``n_tokens`` and ``best_log_prob`` describe the most likely segmentation, with ties broken by
    fewest tokens. ``log_prob`` marginalizes over all segmentations, and ``n_pre_tokens`` counts
    pre-tokens. These four columns replace ``keep`` columns of the same names.

    Rows are processed independently, with no shuffle by key, so IDs may be null or duplicated.
    A null or empty text produces four zeros, and an empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        pre_tokens, offsets = _pre_tokenize(TextBatch.of(batch["text"]))
        dict_encoded = pre_tokens.strings().dictionary_encode()
        indices = dict_encoded.indices.to_numpy().astype(np.intp)
        scores = broadcast_model.value.forward(TextBatch.of(dict_encoded.dictionary))
        n_tokens, best, total = (segment_sums(row[indices], offsets) for row in scores)
        return {
            "n_pre_tokens": np.diff(offsets),
            "n_tokens": n_tokens.astype(np.int64),
            "best_log_prob": best,
            "log_prob": total,
        }

    return annotate(
        docs, count_batch_tokens, _RESULT_SCHEMA, keep, slice_bytes=8 * MEGABYTE
    )


def _pre_tokenize(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    non_empty_starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    data = np.insert(texts.data, non_empty_starts, ord(" "))
    prefixed = TextBatch(
        data.tobytes(), texts.offsets + non_empty_starts.searchsorted(texts.offsets)
    )
    split_mask = data == ord(" ")
    split_mask[1:] &= ~split_mask[:-1]
    return prefixed.split_before(split_mask)


def _merge_forward_scores(
    left: tuple[int, float, float], right: tuple[int, float, float]
) -> tuple[int, float, float]:
    """Merge the forward scores of two sets of segmentations that end at the same position."""
    n_tokens, best, _ = left if (left[1], -left[0]) >= (right[1], -right[0]) else right
    return (
        n_tokens,
        best,
        max(left[2], right[2]) + math.log1p(math.exp(-abs(left[2] - right[2]))),
    )


def _build_trie_levels(
    words: TextBatch, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Build a trie of the non-empty words selected by ``mask``, one vectorized level at a time.

    For each level, yields the nodes' parents in ascending order, the nodes' last bytes, the
    indices of the words that end at that level, and those words' terminal nodes.
    """
    lengths = np.diff(words.offsets)
    active = np.flatnonzero(mask)
    nodes = np.zeros(mask.sum(), np.int64)
    for depth in range(lengths[active].max(initial=0)):
        edge_keys = nodes * 256 + words.data[words.offsets[active] + depth]
        edges, nodes = np.unique(edge_keys, return_inverse=True)
        is_terminal = lengths[active] == depth + 1
        yield edges >> 8, edges & 255, active[is_terminal], nodes[is_terminal]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]
