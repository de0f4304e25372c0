"""Ranks over a whole DataFrame without funnelling it through one task.

``Window.orderBy`` with no partition key makes Spark move every row into a
single partition. These helpers get the same numbers in a distributed way:

1. range-partition the rows by the (total) sort key and sort each partition;
2. take each row's position inside its partition from
   ``monotonically_increasing_id`` (partition index in the upper bits, position
   in the lower 33 bits);
3. count rows per partition; that table has one row per partition, a proven
   bound, so it is summed into offsets and broadcast back.

A dense rank numbers the distinct values the same way and joins them back, so
heavily tied values never form one oversized sort.

The partitioned rows are checkpointed with their positions, and both the counts
and the numbers come from that one stored copy. Range partitioning samples its
input, so computing it once per branch could draw different borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once under the checkpoint folder and continue from the stored copy."""
    return df.checkpoint(eager=True)


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def row_number_global(df: DataFrame, order: list[Column], name: str = "row_num",
                      partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... over all rows in ``order``.

    ``order`` must be a total order (end with a unique key) so positions are
    reproducible when a task is retried. With ``total`` set, the row count is
    added as that column as well.
    """
    n = _partition_count(df, partitions)
    positioned = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ranged = (
        positioned
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    per_partition = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keep = ["_pid", "_offset"]
    if total:
        offsets = offsets.withColumn(total, F.sum("_n").over(Window.partitionBy()))
        keep.append(total)
    numbered = ranged.join(F.broadcast(offsets.select(*keep)), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1)).drop(
        "_mid", "_pid", "_local", "_offset"
    )


def dense_rank_global(df: DataFrame, columns: list[str], order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = dense rank of ``columns`` in ``order`` over all rows.

    Equal values (NULLs included) share a rank. ``order`` sorts the value
    columns; distinct values make it a total order.
    """
    df = materialize(df)
    levels = row_number_global(df.select(*columns).distinct(), order, name, partitions)
    renamed = levels.select(*[F.col(c).alias(f"_lv_{c}") for c in columns], F.col(name))
    cond = [F.col(c).eqNullSafe(F.col(f"_lv_{c}")) for c in columns]
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"_lv_{c}" for c in columns])


def ntile_global(df: DataFrame, order: list[Column], buckets: int, name: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` = SQL ``NTILE(buckets)`` over all rows in ``order``.

    With c rows every bucket holds floor(c / buckets) rows and the first
    c mod buckets buckets one more, filled in order and numbered from 1.
    """
    numbered = row_number_global(df, order, "_rn", partitions, total="_count")
    c, r = F.col("_count"), F.col("_rn")
    base = F.floor(c / buckets)
    extra = c - base * buckets
    big = extra * (base + 1)
    tile = F.when(r <= big, F.floor((r - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((r - 1 - big) / F.greatest(base, F.lit(1))) + 1
    )
    return numbered.withColumn(name, tile.cast("int")).drop("_rn", "_count")


def rank_within_groups(df: DataFrame, groups: list[str], values: list[str], order: list[Column], name: str,
                       dense: bool = False, tiebreak: list[Column] | None = None,
                       partitions: int | None = None) -> DataFrame:
    """SQL ``RANK`` (or ``DENSE_RANK``) per group, without one task per group.

    ``order`` sorts the ``values`` inside a group. Rows are numbered over the
    whole DataFrame in (groups, order, tiebreak) order; a row's rank is the
    first position of its (group, value) level minus the group's first
    position, plus one. For a dense rank the distinct levels are numbered the
    same way. Only per-group and per-level aggregates are joined back, so a
    group holding most rows is still spread over all range partitions.
    """
    keys = groups + values
    group_order = [F.col(g).asc() for g in groups]
    if dense:
        df = materialize(df)
        levels = row_number_global(df.select(*keys).distinct(), group_order + order, "_pos", partitions)
        first_in_level = levels
    else:
        df = row_number_global(df, group_order + order + (tiebreak or []), "_row", partitions)
        first_in_level = df.groupBy(*keys).agg(F.min("_row").alias("_pos"))
        df = df.drop("_row")
    first_in_group = first_in_level.groupBy(*groups).agg(F.min("_pos").alias("_start")).select(
        *[F.col(g).alias(f"_g_{g}") for g in groups], "_start"
    )
    level_rank = first_in_level.join(first_in_group, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups])
    level_rank = level_rank.select(
        *[F.col(c).alias(f"_k_{c}") for c in keys], (F.col("_pos") - F.col("_start") + 1).alias(name)
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys]
    return df.join(level_rank, cond, "inner").drop(*[f"_k_{c}" for c in keys])
