"""Flag rows by ID, using a bitmap to avoid shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.logic import null_to_false
from gridmart.operators import joins
from gridmart.sources.storage import materialize

# Each block covers 4096 consecutive IDs, at one bit per ID.
_BITMAP_BLOCK_BYTES = 512
# The broadcast limit assumes Parquet, which expands by about this factor in memory. Bitmaps don't.
_DECOMPRESSION_FACTOR = 8


def mark_rows(rows: DataFrame, chosen: DataFrame, number: str, flag: str) -> DataFrame:
    """Set `flag` on the rows whose ID, in the `number` column, also appears in `chosen`.

    IDs should form contiguous ranges, like those from `monotonically_increasing_id`. The chosen
    IDs then fit in an exact bitmap of at most one bit per row, which is broadcast for up to about
    600 million rows. Larger inputs fall back to a shuffle join on equal-sized blocks.
    """
    row_id = F.col(number)
    block = F.shiftright(row_id, 12)
    word = F.pmod(F.shiftright(row_id, 6), 64).cast("int")
    bit = F.pmod(row_id, 64).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    mask_array = F.transform(
        F.lit(list(range(64))), lambda n: F.try_element_at("masks", n)
    )
    bitmap = materialize(
        chosen.groupBy(block.alias("_block"), word.alias("word"))
        .agg(mask.alias("mask"))
        .groupBy("_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("masks")
        )
        .select("_block", mask_array.alias("_masks")),
        "marks",
    )
    can_broadcast = (
        bitmap.count() * _BITMAP_BLOCK_BYTES
        <= _DECOMPRESSION_FACTOR * joins.BROADCAST_LIMIT_BYTES
    )
    bitmap = bitmap.hint("broadcast" if can_broadcast else "shuffle_hash")
    is_set = null_to_false(F.bit_get(F.get("_masks", word), bit) == 1)
    joined = rows.join(bitmap, block == F.col("_block"), "left")
    return joined.withColumn(flag, is_set).drop("_block", "_masks")
