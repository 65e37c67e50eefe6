"""Write a stream to the warehouse with exactly-once semantics per micro-batch."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardwarden.storage.files import Folder
from cardwarden.storage.scratch import releasing_scratch
from cardwarden.storage.warehouse import Draft, Warehouse, WarehouseError


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job whose ``apply`` writes each micro-batch to a warehouse draft.

    State lives in the job's tables rather than a state store, so late rows are never dropped,
    key skew is no worse than in a batch job, and the state can be queried while the job runs.
    """

    name: str
    apply: Callable[[Draft, DataFrame], None]

    def start(
        self, source_df: DataFrame, output: Warehouse, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, process available data and stop."""
        checkpoint_dir = f"{output.root}/checkpoints/{self.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(output.spark, checkpoint_dir).read("metadata")
            )["id"]
            self.take(batch_df, batch_id, output, query_id)

        return (
            source_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, source_df: DataFrame, output: Warehouse) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(source_df, output).awaitTermination()

    def take(
        self, batch_df: DataFrame, batch_id: int, output: Warehouse, query_id: str = ""
    ) -> None:
        """Commit a micro-batch atomically with its batch id, so that replays are skipped.

        Batch ids are only meaningful within one checkpoint. If it is lost they restart, and new
        rows would be mistaken for replays, so any ``query_id`` but the original is rejected.
        """
        draft = output.draft()
        job_name = f"stream {self.name}"
        if draft.notes.setdefault(job_name, query_id) != query_id:
            raise WarehouseError(
                f"the checkpoint of {job_name} isn't the one that wrote to {output.root};"
                " restore it, or run the stream into a new warehouse"
            )
        if batch_id < draft.position(job_name):
            return
        with releasing_scratch(output.spark):
            self.apply(draft, batch_df)
        draft.record_position(job_name, batch_id + 1)
        draft.publish()
