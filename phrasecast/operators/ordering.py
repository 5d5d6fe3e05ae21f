"""Running totals within ordered groups, without one task per group.

Numbering sentences or lines inside a file is a running sum over the file's
lines.  A plain window partitioned by file would put a whole file into one
task, and one file can hold a large share of the corpus.  Instead the lines are
cut into fixed blocks of the ordering key: sums inside a block run in a window
over (file, block), and block totals, a table ``block_size`` times smaller, get
their own running sum per file.  The two are joined back on (file, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Ordering-key values per block of a blocked running total.
BLOCK_SIZE = 1 << 14


def block_of(order: str, block_size: int = BLOCK_SIZE) -> Column:
    """Number of the block that an ordering key falls into."""
    return F.floor(F.col(order) / F.lit(block_size))


def running_total(df: DataFrame, group: str | list[str], order: str, value: str, out: str,
                  block_size: int = BLOCK_SIZE, levels: int = 1, block: str | None = None,
                  last: str | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``group`` with a
    smaller ``order`` (an exclusive running sum).  ``order`` must be an integral
    column, unique within a group.

    With ``levels`` > 1 the block totals get the same treatment recursively,
    so even a group with very many blocks (very sparse ``order`` values) is
    never one window task; each extra level costs another pass over the input.

    ``block`` names a column that holds :func:`block_of` the order: rows already
    partitioned by group and block are not shuffled again.  ``last`` names a column to
    add, the greatest ``order`` of the group.
    """
    keys = [group] if isinstance(group, str) else list(group)
    blk, inside, before_blk = f"_rt_block{levels}", f"_rt_in{levels}", f"_rt_before{levels}"
    total = f"_rt_sum{levels}"
    d = (df.withColumnRenamed(block, blk) if block else df.withColumn(blk, block_of(order, block_size)))
    before = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = d.groupBy(*keys, blk).agg(F.sum(value).alias(total), F.max(order).alias("_rt_last"))
    ends = blocks.groupBy(*keys).agg(F.max("_rt_last").alias(last)) if last else None
    blocks = blocks.drop("_rt_last")
    d = d.withColumn(inside, F.coalesce(F.sum(value).over(before), F.lit(0)))
    if levels > 1:
        blocks = (running_total(blocks, keys, blk, total, before_blk, block_size, levels - 1)
                  .select(*keys, blk, before_blk))
    else:
        earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.select(*keys, blk, F.coalesce(F.sum(total).over(earlier), F.lit(0))
                               .alias(before_blk))
    if ends is not None:
        blocks = blocks.join(ends, keys)
    return (d.join(blocks, [*keys, blk])
            .withColumn(out, (F.col(before_blk) + F.col(inside)).cast("bigint"))
            .drop(blk, inside, before_blk))
