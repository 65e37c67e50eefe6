"""A Bloom filter stored as a table, so it can be built and probed without a size limit.

This is a split-block filter (Putze, Sanders and Singler, 2007). Each key sets one bit in each of
the eight words of one block. The filter is built by aggregating per block and probed with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.joins import lookup_join
from cardwarden.schema import plain_fields

_WORD_COLUMNS = [f"word{index}" for index in range(8)]
# Two bytes per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32

FILTER_FIELDS = plain_fields(
    block="bigint", blocks="bigint", **dict.fromkeys(_WORD_COLUMNS, "bigint")
)


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the ``key`` column, sized by the row count."""
    num_blocks = df.count() // _KEYS_PER_BLOCK + 1
    word_aggs = [
        F.expr(f"bit_or({_bit_mask_sql(index)}) AS {word}")
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    blocks_df = _with_hash_columns(df, key, num_blocks).groupBy("block").agg(*word_aggs)
    return blocks_df.select(
        "block", F.lit(num_blocks).cast("bigint").alias("blocks"), *_WORD_COLUMNS
    )


def with_maybe_present(
    df: DataFrame, bloom_filter: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the key is definitely not in the filter."""
    first_block = bloom_filter.select("blocks").first()
    hashed = _with_hash_columns(df, key, first_block.blocks if first_block else 1)
    all_bits_set = " AND ".join(
        f"({word} & {_bit_mask_sql(index)}) <> 0"
        for index, word in enumerate(_WORD_COLUMNS)
    )
    probed = lookup_join(hashed, bloom_filter, "block", "left")
    return probed.selectExpr(*df.columns, f"nvl({all_bits_set}, false) AS {output_col}")


def _with_hash_columns(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    block_expr = f"pmod(xxhash64({key}), {num_blocks}) AS block"
    return df.selectExpr("*", block_expr, f"xxhash64('bits', {key}) AS _bits")


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"
