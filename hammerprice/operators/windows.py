"""Ordered computations that stay distributed: global running totals and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.session import ensure_checkpoint_dir


def global_running_total(df: DataFrame, order_cols: Sequence[Column | str], value: str,
                         out: str = "running_total", pos: str = "pos", partitions: int | None = None) -> DataFrame:
    """Running sum and 1-based position over a total order, without one-task windows.

    Rows are range-partitioned on the order, each partition is summed, partition
    offsets are accumulated over the (few) partition totals, and a per-partition
    window adds the local running sum. The order must be total (break ties).

    The partitioned rows are checkpointed: range boundaries come from a sample, so totals and
    running sums must read one and the same partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_tot"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_coff"),
    )
    local = Window.partitionBy("_pid").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("_loc", F.sum(value).over(local)).withColumn(
        "_lpos", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)))
    # One row per partition, so the broadcast is bounded by the partition count.
    return (with_local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_loc") + F.col("_off"))
            .withColumn(pos, (F.col("_lpos") + F.col("_coff")).cast("long"))
            .drop("_pid", "_loc", "_off", "_lpos", "_coff"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], k: Column | str,
                    rank: str = "rank", salt_buckets: int = 32, salt_col: str | None = None) -> DataFrame:
    """Rows ranked 1..k within each group, exact, with hot groups split first.

    Phase one ranks inside (group, salt) and keeps at most k there; phase two ranks
    the survivors of each group (at most salt_buckets * k rows). ``k`` may be a column
    that is constant within a group.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    kc = F.col(k) if isinstance(k, str) else k
    salt = F.abs(F.hash(F.col(salt_col) if salt_col else F.to_json(F.struct(*df.columns)))) % salt_buckets
    first = (df.withColumn("_salt", salt)
             .withColumn("_r1", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*cols)))
             .filter(F.col("_r1") <= kc).drop("_r1", "_salt"))
    return (first.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*cols)))
            .filter(F.col(rank) <= kc))


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate (global bounds, totals) to every row.

    The right side is a global aggregate, exactly one row, so broadcasting it is bounded.
    """
    return df.withColumn("_one", F.lit(0)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one").drop("_one")


def prefix_join(ordered: DataFrame, total: str, pos: str, probes: DataFrame, limit: str,
                block_size: int = 1024) -> DataFrame:
    """Pairs (probe, row) with row[total] <= probe[limit], where ``total`` never falls
    along ``pos`` (a running sum of positive values), as an equi-join.

    Each probe's rows are a prefix of the order. Rows are grouped in blocks of
    ``block_size`` positions; a merged, globally ordered pass over block start values and
    probe limits counts the blocks each probe reaches. A probe then joins those block ids
    only, so the work is its output plus at most one partial block, with no
    probe-by-row comparison and no broadcast of either side.
    """
    blocks = ordered.withColumn("_blk", F.floor((F.col(pos) - 1) / block_size))
    starts = blocks.groupBy("_blk").agg(F.min(total).alias("_v")).select(
        "_v", F.lit(1).alias("_is_blk"), F.lit(None).cast("long").alias("_probe"))
    ensure_checkpoint_dir(probes.sparkSession)
    keyed = probes.withColumn("_probe", F.monotonically_increasing_id()).checkpoint()  # both joins must see the same ids
    events = starts.unionByName(keyed.select(F.col(limit).cast(starts.schema["_v"].dataType).alias("_v"),
                                             F.lit(0).alias("_is_blk"), "_probe"))
    # Block starts equal to a limit come first: the row at the start of that block fits.
    counted = global_running_total(events.filter(F.col("_v").isNotNull()),
                                   [F.col("_v"), F.col("_is_blk").desc(), F.col("_probe")], "_is_blk",
                                   out="_reached", pos="_epos")
    reach = counted.filter(F.col("_is_blk") == 0).select("_probe", "_reached")
    fanned = keyed.join(reach, "_probe").filter(F.col("_reached") > 0).withColumn(
        "_blk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_reached").cast("long") - 1)))
    return fanned.join(blocks, "_blk").filter(F.col(total) <= F.col(limit)).drop("_blk", "_probe", "_reached")
