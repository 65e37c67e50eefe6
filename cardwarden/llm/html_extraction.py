"""Extract the main text of web pages by classifying blocks with a recurrent network.

Following Leonhardt, Anand and Khosla (2020), each leaf block is encoded as a feature vector of
its ancestor tags and its words. A bidirectional LSTM runs over the page's vectors, so every
block is classified in the context of the whole page.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Sequence
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from cardwarden.llm.html_blocks import Block, extract_leaf_blocks
from cardwarden.llm.html_labels import (
    LabelledPage,
    SyntheticPageGenerator,
    Path,
    Role,
    label_by_markup,
    infer_markup_role,
)
from cardwarden.llm.lstm import BiLstm
from cardwarden.llm.tasks import Columns, annotate, bounded_sample
from cardwarden.llm.words import NOT_SPACE, TextBatch

# Tags with their own feature index. All other tags share one out-of-vocabulary index.
_TAGS = """article main section div p h1 h2 h3 h4 ul ol li dl table td th blockquote pre figure
    aside footer form header nav""".split()
_TAG_INDEX = {tag: index for index, tag in enumerate(_TAGS)}
_NAME_SLOTS, _WORD_SLOTS = 16, 32
# Smooths word frequencies so a one- or two-word block doesn't weigh as much as a paragraph.
_WORD_SMOOTHING = 8
# Longer pages are split into training sequences of at most this many blocks.
_TRAINING_BLOCKS = 80


def train_block_classifier(
    pages: DataFrame,
    labelled_pages: Sequence[LabelledPage] = (),
    max_sample_pages: int = 256,
    max_page_bytes: int = 2**18,
    layouts: int = 3072,
    seed: int = 0,
) -> BiLstm:
    """Train the classifier on a bounded sample of the ``html`` column; see ``html_labels``.

    Samples up to ``max_sample_pages`` pages of at most ``max_page_bytes`` bytes each. The training
    set combines the sampled pages that can be labelled from their markup, ``layouts`` synthetic
    pages and any hand-labelled ``labelled_pages``. If there are no usable pages, the model is
    trained on the synthetic pages alone.
    """
    candidates = pages.where(F.octet_length("html") <= max_page_bytes)
    sample = bounded_sample(candidates, "html", max_sample_pages, seed)
    examples = [label_by_markup(extract_leaf_blocks(html)) for html in sample]
    paragraphs = [block.text for page in examples for block, is_main in page if is_main]
    random.Random(seed).shuffle(paragraphs)
    generator = SyntheticPageGenerator(paragraphs, seed)
    examples += [*labelled_pages, *(generator.page() for _ in range(layouts))]

    features, offsets = vectorize_blocks(
        [[block for block, _ in page] for page in examples]
    )
    labels = np.array([is_main for page in examples for _, is_main in page])
    chunks = [
        slice(start, min(start + _TRAINING_BLOCKS, page_end))
        for page_start, page_end in pairwise(offsets)
        for start in range(page_start, page_end, _TRAINING_BLOCKS)
    ]
    model = BiLstm(features.shape[1], seed=seed)
    model.fit([(features[chunk], labels[chunk]) for chunk in chunks], seed=seed)
    return model


def extract_main_text(
    pages: DataFrame, model: BiLstm, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns plus the main ``text`` extracted from each row's full ``html``.

    The text consists of the blocks classified as main content, one per line in document order.
    Character references are decoded, and whitespace within a block, including ``<br>``, is
    collapsed to a single space. Scripts, styles, controls and hidden elements are always excluded.
    ``n_blocks`` and ``n_main_blocks`` are also added; all three replace any ``keep`` columns of
    the same name.

    Rows are processed independently with no shuffle, so ids may be null or duplicated. Null and
    empty pages yield an empty text, malformed markup is parsed on a best-effort basis, and empty
    input yields an empty DataFrame.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        parsed_pages = [extract_leaf_blocks(html) for html in batch["html"].to_pylist()]
        features, offsets = vectorize_blocks(parsed_pages)
        main_masks = np.split(
            broadcast_model.value.logits(features, offsets) > 0, offsets[1:-1]
        )
        main_texts = [
            [block.text for block in compress(*page)]
            for page in zip(parsed_pages, main_masks)
        ]
        return {
            "text": ["\n".join(texts) for texts in main_texts],
            "n_blocks": np.diff(offsets),
            "n_main_blocks": [len(texts) for texts in main_texts],
        }

    schema = "text string, n_blocks bigint, n_main_blocks bigint"
    return annotate(pages, extract_batch, schema, keep, reads=["html"])


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the row offsets of the pages."""
    blocks = [block for page in pages for block in page]
    path_features = np.array([_path_vector(block.path) for block in blocks], np.float32)
    texts = TextBatch.of(
        pa.array([block.text for block in blocks], pa.string())
    ).lowered()
    words = texts.words(NOT_SPACE)
    bins = offsets_to_segment_ids(words.offsets) * _WORD_SLOTS + (
        words.hashes() % _WORD_SLOTS
    ).astype(np.intp)
    word_counts = np.bincount(bins, minlength=len(blocks) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )
    text_features = [
        np.log1p(words.counts) / 2 - 1,
        np.isin(texts.data[texts.offsets[1:] - 1], list(b".!?")),
        [block.link_share for block in blocks],
    ]
    transitions = [
        transition
        for page in pages
        for transition in _moves([block.path for block in page])
    ]
    feature_groups = [
        path_features.reshape(len(blocks), len(_path_vector(()))),
        word_counts / (words.counts + _WORD_SMOOTHING)[:, None],
        np.column_stack(text_features),
        np.minimum(np.reshape(transitions, (-1, 2)), 4) / 2,
    ]
    return np.hstack(feature_groups, dtype=np.float32), lengths_to_offsets(
        [len(page) for page in pages]
    )


@lru_cache(maxsize=2**14)
def _path_vector(path: Path) -> np.ndarray:
    """Encode a block's ancestor tags, innermost tag, hashed element names and markup role."""
    ancestors, innermost = np.zeros((2, len(_TAGS) + 1), np.float32)
    hashed_names = np.zeros(_NAME_SLOTS, np.float32)
    role = np.zeros(len(Role), np.float32)
    tag_indices = [
        _TAG_INDEX.get(tag, -1) for tag, _ in path if tag not in ("html", "body")
    ]
    ancestors[tag_indices], innermost[tag_indices[-1:]] = 1, 1
    hashed_names[
        [zlib.crc32(name.encode()) % _NAME_SLOTS for _, names in path for name in names]
    ] = 0.25
    role[infer_markup_role(path)] = 2
    return np.concatenate((ancestors, innermost, hashed_names, role))


def _moves(paths: Sequence[Path]) -> list[tuple[int, int]]:
    """Count the elements closed and opened between each block of a page and the previous one."""
    transitions = []
    for previous, path in pairwise([*paths[:1], *paths]):
        common_depth = min(len(previous), len(path))
        while previous[:common_depth] != path[:common_depth]:
            common_depth -= 1
        transitions.append((len(previous) - common_depth, len(path) - common_depth))
    return transitions
