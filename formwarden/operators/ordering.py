"""Dense positions in a global order without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwarden.session import shared_dir


def ordered_position(df: DataFrame, order_cols, name: str = "position", start: int = 1) -> DataFrame:
    """Add a dense position (start, start+1, ...) following order_cols.

    The rows are range-partitioned and sorted, the result is checkpointed so
    that partitions are stable, and each row's position is the number of rows
    in earlier partitions plus its index inside its own partition. Only one
    count per partition reaches the driver.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order_cols).checkpoint(eager=True)
    with_ids = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = sorted(
        (r["_pid"], r["n"]) for r in with_ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return with_ids.withColumn(
        name, (F.lit(start) + offset_map[F.col("_pid")] + local).cast("int")
    ).drop("_pid", "_mid")


def exact_percentile(df: DataFrame, key: str, value: str, q: float, name: str = "percentile") -> DataFrame:
    """Exact percentile per key by linear interpolation between the closest
    ranks (position q * (n - 1) over the sorted values), as (key, name).

    No group is gathered in one task: equal values are counted first, the
    distinct ones are range-partitioned and sorted by (key, value), so a large
    group spans many partitions. The ranks that a value covers follow from
    running sums of the counts: those of the key's earlier partitions (at most
    partitions + keys rows) and those within the value's own partition. Only
    the values around the position are kept.
    """
    shared_dir(df.sparkSession)
    rows = df.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = rows.groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_n"))
    tagged = counted.orderBy("_k", "_v").checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    by_key = Window.partitionBy("_k")
    earlier = by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid", "_k").agg(F.sum("_n").alias("_in_part")).select(
        "_pid", "_k",
        F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_in_part").over(by_key).alias("_total"),
    )
    end = F.col("_off") + F.sum("_n").over(Window.partitionBy("_pid", "_k").orderBy("_v"))
    ranked = tagged.join(offsets, ["_pid", "_k"]).select("_k", "_v", "_total", "_n", end.alias("_end"))
    h = F.lit(q) * (F.col("_total") - 1)

    def holds(rank):
        return (F.col("_end") - F.col("_n") <= rank) & (rank < F.col("_end"))

    lo, hi = holds(F.floor(h)), holds(F.ceil(h))
    picked = ranked.where(lo | hi).groupBy("_k").agg(
        F.max(F.when(lo, F.col("_v"))).alias("_lo"),
        F.max(F.when(hi, F.col("_v"))).alias("_hi"),
        F.first(h - F.floor(h)).alias("_frac"),
    )
    return picked.select(
        F.col("_k").alias(key),
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias(name),
    )
