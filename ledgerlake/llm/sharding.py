"""Contiguous shards with nearly equal numbers of bytes.

The documents are put in one order over the whole table.  The bytes of each
partition give the bytes in front of it, a running sum gives those in front of
each document, and the order is cut where that sum reaches equal targets.  Only
sizes and the columns asked for are sorted, and only one row per partition and
one per shard is sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored


def place_in_shards(docs: DataFrame, keep: list[str], shards: int) -> DataFrame:
    """``row`` (a struct of the columns ``keep``), ``size``, ``shard`` and ``slot`` of each document.

    ``size`` is the text's UTF-8 bytes and one more for the end of its line.  A
    document goes where its middle falls, so a shard misses its share by no more
    than half a document at either end.  ``slot`` numbers a shard's documents
    from 0.

    Documents are ordered by a hash of their text, then by ``doc_id``: each shard
    holds a mix of the whole corpus, and copies of one text are neighbours.  Equal
    rows take neighbouring slots.  A null text has no bytes and a null ``doc_id``
    comes first.  Shards stay empty if there are too few documents; an empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.struct(*keep).alias("row"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_key"), F.col("doc_id").alias("id"),
    )
    ranges = sized.repartitionByRange("text_key", "id").sortWithinPartitions("text_key", "id")
    # Stored, as the ranges are drawn anew whenever they are computed.
    ordered = stored(ranges.select("row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ordered-sizes")

    parts = ordered.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    in_front = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(in_front), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(in_front), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
    )
    so_far = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ordered.withColumns({"bytes": F.sum("size").over(so_far), "number": F.row_number().over(so_far)})
    middle = "cast(2 * (bytes_before + bytes) - size as decimal(20, 0))"
    placed = summed.join(F.broadcast(offsets), "part").select(
        "row", "size", (F.col("rows_before") + F.col("number")).alias("number"),
        F.expr(f"int({middle} * {int(shards)} div (2 * total))").alias("shard"),
    )
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("row", "size", "shard", (F.col("number") - F.col("first")).alias("slot"))
