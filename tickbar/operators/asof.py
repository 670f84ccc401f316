"""As-of lookups: the latest event at or before each probe time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.times import floor_minute


def latest_at_or_before(
    probes: DataFrame, probe_col: str, events: DataFrame, event_col: str, out: str
) -> DataFrame:
    """Add ``out``: the latest distinct event time at or before each probe.

    Probes are whole minutes, so of all events within one minute only the last
    counts, and a day has at most 1,440.  They are grouped by day.  A probe looks at its own day's times and,
    failing those, at the latest time of any earlier day, which a running max
    over the per-day table carries forward.  That table has one row per day,
    so its ordered window stays small however many events or probes there are.
    """
    ev = events.select(F.col(event_col).alias("_t")).where(F.col("_t").isNotNull())
    # Minutes end with their whole time: 08:10:00 belongs to the minute before it.
    minute = floor_minute(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("_t")))
    ev = ev.groupBy(F.to_date("_t"), minute).agg(F.max("_t").alias("_t")).select("_t")
    per_day = ev.groupBy(F.to_date("_t").alias("_d")).agg(
        F.sort_array(F.collect_list("_t")).alias("_times"), F.max("_t").alias("_dmax")
    )
    probe_days = probes.select(F.to_date(F.col(probe_col)).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    days = (
        per_day.select("_d", "_dmax")
        .unionByName(probe_days.withColumn("_dmax", F.lit(None).cast(per_day.schema["_dmax"].dataType)))
        .groupBy("_d")
        .agg(F.max("_dmax").alias("_dmax"))
    )
    earlier = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.max("_dmax").over(earlier)).join(per_day.select("_d", "_times"), "_d", "left")
    p = F.col(probe_col)
    joined = probes.join(F.broadcast(days), F.to_date(p) == F.col("_d"), "left")
    same_day = F.array_max(F.filter(F.col("_times"), lambda t: t <= p))
    return joined.withColumn(out, F.when(p.isNotNull(), F.coalesce(same_day, F.col("_before")))).drop(
        "_d", "_times", "_dmax", "_before"
    )
