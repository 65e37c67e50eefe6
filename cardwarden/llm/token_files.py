"""Store token IDs as Arrow stream files of fixed-length sequences that a trainer can memory-map.

An output directory holds one ``.arrows`` shard per range of document IDs, and a Parquet table
``manifest`` that is written last. Each row of a shard is one sequence:

- ``input_ids`` and ``attention_mask``: fixed-size lists. Documents are packed across sequence
  boundaries; only a shard's last sequence is padded, with the mask set to false for the padding.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their end offsets
  within it. The EOS token alone can't mark the boundaries, as it may also occur inside a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    offsets_to_segment_ids,
    pack_bytes,
    pack_lists,
    unpack_lists,
)
from cardwarden.llm.tasks import (
    MEGABYTE,
    map_batches,
    estimate_partition_count,
    releasing_shuffles,
    slice_batches,
)
from cardwarden.llm.tokenizing import Encoder
from cardwarden.storage.files import Folder

_MANIFEST_SCHEMA = (
    "file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)
_TEXT_BYTES_PER_SHARD = 256 * MEGABYTE
# Range partitioning samples its keys to find the bounds, so use only a text prefix of this length.
_BOUND_CHARACTERS = 64


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: Encoder,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize ``text`` into a new directory, ordered by ``doc_id``, and return the manifest.

    The manifest lists each shard's ``file``, ``n_documents``, ``n_sequences``, ``n_tokens`` and
    ``start``, the number of tokens in all preceding shards. Each task writes a unique temporary
    file through ``pyarrow.fs`` and then renames it, so task failures and retries are safe.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as
    it needs. Null IDs sort first. Rows with duplicate IDs are all written, ordered by text, and
    may span several shards. Other columns are ignored. An empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if Folder(spark, output_dir).names("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], *broadcast_encoder.value.encode(batch["text"]))
            for batch in slice_batches(batches, "text", 4 * MEGABYTE)
        )
        file_name = f"shard-{TaskContext.get().partitionId():08d}.arrows"
        sequences = _sequence_batches(encoded, sequence_length, sequences_per_batch)
        yield from _write_shard(sequences, output_dir, file_name)

    if shards is None:
        min_shards = min(
            estimate_partition_count(docs, 2 * MEGABYTE),
            spark.sparkContext.defaultParallelism,
        )
        shards = max(estimate_partition_count(docs, _TEXT_BYTES_PER_SHARD), min_shards)
    text_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    partitioned_df = text_df.repartitionByRange(
        shards, "doc_id", F.substring("text", 1, _BOUND_CHARACTERS)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    # An unpartitioned window is safe here: there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    with releasing_shuffles(spark):
        manifest_df = map_batches(sorted_df, write_shard, _MANIFEST_SCHEMA).withColumn(
            "start", start_offset
        )
        manifest_df.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{input_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` from the shards.

    ``start`` is the number of tokens in all preceding documents. ``token_ids`` is a binary column
    holding the IDs, including the EOS token, as little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(f"{input_dir}/{shard['file']}")
            with filesystem.open_input_stream(path) as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), shard["start"]
                )

    manifest_df = read_manifest(spark, input_dir).select("file", "start")
    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(partitioned_df, read_shards, schema)


class MemoryMappedShard:
    """Random access to the sequences of a local shard through a memory map."""

    def __init__(self, path: str | Path) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(str(path))))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a sequence's IDs as a zero-copy view, and its mask unpacked to a byte per token."""
        ids, mask = self.views(index)
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def views(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return zero-copy views of a sequence's IDs and its bit-packed attention mask."""
        batch_index, row_index = divmod(range(len(self))[index], len(self._batches[0]))
        ids, mask = (
            self._batches[batch_index][name][row_index]
            for name in ("input_ids", "attention_mask")
        )
        return ids.values, mask.values


def _sequence_batches(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    sequence_length: int,
    sequences_per_batch: int,
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into fixed-size batches of sequences; the last may be smaller."""
    batch_tokens = sequence_length * sequences_per_batch
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, np.uint8)
    ends = np.empty(0, np.int64)
    for new_doc_ids, new_ids, offsets in encoded:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        ends = np.append(ends, offsets[1:] + len(ids))
        ids = np.append(ids, new_ids)
        while len(ids) >= batch_tokens:
            n_ended = int(ends.searchsorted(batch_tokens, "right"))
            yield _build_sequence_batch(
                doc_ids[:n_ended], ids[:batch_tokens], ends[:n_ended], sequence_length
            )
            doc_ids = doc_ids[n_ended:]
            ids = ids[batch_tokens:]
            ends = ends[n_ended:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(doc_ids, ids, ends, sequence_length)


def _build_sequence_batch(
    doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % sequence_length)
    ids, mask = np.pad(ids, padding), np.pad(np.ones(len(ids), bool), padding)
    offsets = ends.searchsorted(np.arange(0, len(ids) + 1, sequence_length), "right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": pack_lists(doc_ids, offsets),
            "doc_ends": pack_lists(
                ((ends - 1) % sequence_length + 1).astype(np.int32), offsets
            ),
        }
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], output_dir: str, file_name: str
) -> Iterator[pa.RecordBatch]:
    """Write a shard and yield its manifest row. Empty shards are skipped."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, path = _resolve_filesystem(output_dir)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid4().hex}.pending"
    manifest_row = {
        "file": file_name,
        "n_documents": 0,
        "n_sequences": 0,
        "n_tokens": 0,
    }
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            manifest_row["n_documents"] += len(batch["doc_ids"].values)
            manifest_row["n_sequences"] += len(batch)
            manifest_row["n_tokens"] += batch["attention_mask"].values.true_count
    filesystem.move(temp_path, f"{path}/{file_name}")
    yield pa.RecordBatch.from_pylist([manifest_row])


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    carryover_ids = np.empty(0, np.uint8)
    for batch in batches:
        n_unpadded = batch["attention_mask"].flatten().true_count
        ids = np.append(
            carryover_ids, batch["input_ids"].flatten().to_numpy()[:n_unpadded]
        )
        ends, list_offsets = unpack_lists(batch["doc_ends"])
        ends = (
            ends.to_numpy()
            + offsets_to_segment_ids(list_offsets) * batch["input_ids"].type.list_size
        )
        offsets = np.append(0, ends + len(carryover_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pack_bytes(ids.astype("<u4"), offsets),
            }
        )
        carryover_ids = ids[offsets[-1] :]
        start = start + offsets[-1]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed_uri.path
    return fs.FileSystem.from_uri(uri)
