"""Global positions in a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted, each task numbers its own rows, and a
tiny table of per-partition counts (one row per partition) gives every partition
its starting offset. The numbered rows are checkpointed first so that both reads
see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the rank of each row in ``order`` (which must be a total order),
    counted from ``start``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + local + F.lit(start))
        .drop("_row_tag", "_part", "_offset")
    )
