"""Batch-encode texts with a ``tokenizers`` file, many times faster than one text at a time.

A byte-level BPE tokenizer never merges across a word boundary. Texts are therefore split at word
boundaries, the library encodes each distinct chunk once, and NumPy reassembles the token IDs.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardwarden.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from cardwarden.llm.words import ASCII_LETTERS, TextBatch, byte_class

# The split pattern used by word-level BPE tokenizers, which drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_VISIBLE, _GAPS, _PAUSES = map(byte_class, (rb"[\x21-\x7E]", rb"[ \n]", rb"[.,]"))
# UTF-8 lead bytes of the two-byte characters from U+00C0 up, none of which is whitespace.
_LETTER_LEADS = byte_class(rb"[\xC3-\xDF]")
_REMEMBERED_BYTES = 2**25
_CHUNKS_PER_CALL = 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class Encoder:
    """Produces the IDs of ``Tokenizer.encode(text, add_special_tokens=False)`` plus an EOS token.

    Designed to be broadcast: executors then need no access to the tokenizer file, and each Python
    worker keeps a bounded chunk cache across the tasks of a job. Tokenizers that aren't known to
    respect word boundaries are given whole texts instead of chunks.
    """

    def __init__(self, path: str | Path, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._cuts_words = _respects_word_ends(json.loads(self._definition))
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, treating nulls as empty texts."""
        texts = TextBatch.of(column)
        split_mask = (
            _word_ends(texts) if self._cuts_words else np.zeros(len(texts.raw), bool)
        )
        chunks, chunk_offsets = texts.split_before(split_mask)
        dict_encoded = chunks.strings().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        counts = (self._offsets[cache_indices + 1] - starts).take(indices)
        # Gather in parts: a full index array would take many times the memory of the IDs.
        parts = zip(
            np.array_split(starts.take(indices), 16), np.array_split(counts, 16)
        )
        ids = np.concatenate([self._ids.take(concat_ranges(*part)) for part in parts])
        lengths = segment_sums(counts, chunk_offsets)
        return np.insert(ids, lengths.cumsum(), self._end_id), lengths_to_offsets(
            lengths + 1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if self._chunks.nbytes > _REMEMBERED_BYTES:
            self._forget()
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._remember(chunks.take(misses))
        return cache_indices

    def _remember(self, chunks: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
            counts = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(batch)
            )
            offsets.append(offsets[-1][-1] + counts.cumsum(dtype=np.int32))
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, self.id_type), np.zeros(1, np.int32)


def _word_ends(texts: TextBatch) -> np.ndarray:
    """Return a byte mask of word boundaries.

    A boundary is a space or newline after a visible character, or a period or comma after an
    ASCII letter.
    """
    after_visible = np.zeros(len(texts.raw), bool)
    after_visible[1:] = texts.marks(_VISIBLE)[:-1]
    after_visible[2:] |= texts.marks(_LETTER_LEADS)[:-2]
    is_boundary = after_visible & texts.marks(_GAPS)
    is_boundary[1:] |= texts.marks(ASCII_LETTERS)[:-1] & texts.marks(_PAUSES)[1:]
    return is_boundary


def _respects_word_ends(config: dict) -> bool:
    """Return whether the tokenizer encodes chunks split at ``_word_ends`` independently."""
    normalizer = config["normalizer"] or {"normalizers": []}
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    if any(
        step not in safe_normalizers
        for step in normalizer.get("normalizers", [normalizer])
    ):
        return False
    if any(
        t["rstrip"] or set(t["content"]) & set(" \n.,") for t in config["added_tokens"]
    ):
        return False
    match config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return True
        case {
            "pretokenizers": [split, {"type": "ByteLevel", "add_prefix_space": False}]
        }:
            word_split_options = {
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
            }
            return split == {"type": "Split", "invert": True} | word_split_options
    return False
