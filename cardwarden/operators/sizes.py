"""Broadcast, materialization and partitioning decisions based on a DataFrame's input size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwarden.storage.scratch import materialize

# Target compressed input size per task when rows are expensive to decode.
_BYTES_PER_CPU_BOUND_TASK = 2**18
# Target compressed input size per task when a task holds all of its rows in memory.
_BYTES_PER_MEMORY_BOUND_TASK = 2**23


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs. Inputs of unknown size count as very large.

    Spark's own estimate multiplies the sizes of joined inputs, which is far too high for a
    chain of many-to-one joins.
    """
    total_bytes = 0
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        total_bytes += int(str(leaves.next().computeStats().sizeInBytes()))
    return total_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame if its inputs are large; with small inputs, recomputing is cheaper.

    This helps if the result is read twice, or if it is much smaller than its inputs: its actual
    size then determines the join strategy, before the other side is shuffled unnecessarily.
    """
    return df if fits_broadcast(df) else materialize(df)


def repartition_for_decoding(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` for CPU-bound decoding, scaling the task count with input size."""
    num_partitions = min(
        estimate_input_bytes(df) // _BYTES_PER_CPU_BOUND_TASK,
        get_shuffle_partitions(df),
    )
    return df.repartition(num_partitions, *columns) if num_partitions > 1 else df


def repartition_by_size(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` so that larger inputs get more partitions instead of larger ones.

    Inputs that are small or of unknown size use the session's shuffle partition count.
    """
    input_bytes = estimate_input_bytes(df)
    is_size_known = input_bytes < df.sparkSession._jconf.defaultSizeInBytes()
    num_partitions = input_bytes // _BYTES_PER_MEMORY_BOUND_TASK if is_size_known else 0
    return df.repartition(max(num_partitions, get_shuffle_partitions(df)), *columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
