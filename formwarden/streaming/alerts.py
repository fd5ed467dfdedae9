"""Windowed alerts over the request log stream.

Each micro-batch adds its per-window partial sums (tumbling windows aligned
to the epoch, [start, end)), filed by the day of the window. The alert views sum
the partials and keep the windows over the limit. A batch only ever replaces its
own partials, so a restart never counts a row twice.

What a batch reads does not grow with the stream: the days whose windows close
with it, and those that its late rows belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.streaming.runner import read_sink, run, write_batch

PARTIALS = ("window_start timestamp, window_end timestamp, requests long, failures long, duration_sum double, "
            "latest timestamp, day string, batch_id string")


def window_partials_stream(spark: SparkSession, requests: DataFrame, minutes: int, out: str,
                           available_now: bool = True, processing_time: str | None = None,
                           alert=None, alerts_out: str | None = None, lateness: str = "15 minutes"):
    """Per-window request, failure and duration sums, one partition per day and micro-batch.

    With alert (failure_rate_alert or slow_execution_alert) and alerts_out,
    each micro-batch also appends the alert rows of windows that closed: a
    window closes once its end is `lateness` behind the latest request seen.
    Late rows can still raise an alert for a closed window. No window is
    reported twice, also when a batch is replayed.
    """
    horizons = f"{alerts_out}_horizons"

    def closed_before(batch_id: int) -> dt.datetime | None:
        """Windows that ended by then were closed by earlier batches; None before the first."""
        row = read_sink(spark, horizons, "closed timestamp, batch_id string").where(F.col("batch_id") == str(batch_id - 1)).first()
        return row and row["closed"]

    def handle(batch: DataFrame, batch_id: int):
        w = F.window("timestamp", f"{minutes} minutes")
        partial = batch.groupBy(w.alias("w")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("success") == F.lit(False)).alias("failures"),
            F.sum("duration").alias("duration_sum"),
            F.max("timestamp").alias("latest"),
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "requests", "failures", "duration_sum", "latest", F.to_date("w.start").alias("day"))
        write_batch(partial, out, batch_id, ["day"])
        if alert is None or alerts_out is None:
            return
        partials = read_sink(spark, out, PARTIALS)
        own = partials.where(F.col("batch_id") == str(batch_id))
        before = closed_before(batch_id)
        seen = own.agg((F.max("latest") - F.expr(f"INTERVAL {lateness}")).alias("closed"), F.collect_set("day").alias("days")).first()
        closed = max(filter(None, (before, seen["closed"])), default=None)
        write_batch(spark.createDataFrame([(closed,)], "closed timestamp"), horizons, batch_id)
        if closed is None:
            return
        # A window's day is at most one before the day of its end.
        start = F.lit(before or dt.datetime(1900, 1, 1)).cast("timestamp")
        closing_day = F.col("day").between(F.date_sub(start, 1).cast("string"), F.to_date(F.lit(closed)).cast("string"))
        read = F.col("day").isin(seen["days"]) | closing_day
        touched = own.select("window_start").withColumn("late", F.lit(True))
        ended = F.col("window_end") <= F.lit(closed)
        due = partials.where(read & ended & (F.col("batch_id").cast("long") <= batch_id)).join(touched, "window_start", "left")
        due = alert(due.where(F.col("late") | (F.col("window_end") > start)).drop("late"))
        earlier = read_sink(spark, alerts_out, "window_start timestamp, day string, batch_id string")
        earlier = earlier.where(read & (F.col("batch_id").cast("long") < batch_id))
        due = due.join(earlier, "window_start", "left_anti").withColumn("day", F.to_date("window_start"))
        write_batch(due, alerts_out, batch_id, ["day"])

    return run(requests, handle, f"{out}/_progress", available_now, processing_time)


def _totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "window_end").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.sum("duration_sum").alias("duration_sum"),
    )


def failure_rate_alert(partials: DataFrame, max_rate: float = 0.05) -> DataFrame:
    """Windows in which more than max_rate of requests failed."""
    t = _totals(partials)
    return t.select(
        "window_start", "window_end", "requests", "failures",
        (F.col("failures") / F.col("requests")).alias("failure_rate"),
    ).where(F.col("failure_rate") > max_rate)


def slow_execution_alert(partials: DataFrame, max_mean_ms: float = 30_000.0) -> DataFrame:
    """Windows whose mean request duration is above max_mean_ms."""
    t = _totals(partials)
    return t.select(
        "window_start", "window_end", "requests", (F.col("duration_sum") / F.col("requests")).alias("avg_duration")
    ).where(F.col("avg_duration") > max_mean_ms)
