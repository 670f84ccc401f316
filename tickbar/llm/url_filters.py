"""URL filtering against dated lists: every capture meets the list of its time.

A list changes: names are added and removed on known dates.  Consecutive
entries of one name become validity intervals, and each capture joins the
entries of its host and of the host's parent domains that were active when it
was fetched.  All work is DataFrame joins on the exact name, so it does not
depend on the number of list entries.  Names that very many captures share,
such as ``com``, leave before a large list is joined unless it has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbar.llm.joins import HOT_KEYS
from tickbar.llm.tables import saved

#: Intervals that may be broadcast, at most (about 100 bytes each).
BROADCAST_ROWS = 200_000


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port or a final dot; empty when there is none."""
    host = F.regexp_extract(url, r"^\s*+[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?+([^/:?#\s]*+)", 1)
    return F.lower(F.regexp_replace(F.coalesce(host, F.lit("")), r"\.$", ""))


def validity_intervals(events: DataFrame) -> DataFrame:
    """``name``, ``listed_at``, ``removed_at`` of list ``events(name, at, action)``.

    An ``add`` opens an interval unless the name is listed already, and the
    next ``remove`` closes it (null: still listed).  Of events of one name at
    one time the removal counts last.  Repeated events change nothing; events
    without a name, a time or a known action are ignored.
    """
    clean = events.select(F.lower(F.trim("name")).alias("name"), "at", "action").where(
        "name <> '' and at is not null and action in ('add', 'remove')"
    )
    moment = clean.groupBy("name", "at").agg((F.max("action") == "add").alias("listed"))
    order = Window.partitionBy("name").orderBy("at")
    changes = moment.withColumn("before", F.coalesce(F.lag("listed").over(order), F.lit(False))).where(
        "listed <> before"
    )
    return (
        changes.withColumn("removed_at", F.lead("at").over(order)).where("listed")
        .select("name", F.col("at").alias("listed_at"), "removed_at")
    )


def _without_idle_names(names: DataFrame, intervals: DataFrame) -> DataFrame:
    """``names`` without those that take over one in 2**16 of its rows and are not listed: 2**16 names at most."""
    counts = saved(names.groupBy("name").count(), "names")
    total = counts.agg(F.sum("count")).first()[0] or 0
    idle = counts.where(F.col("count") > total // HOT_KEYS).join(intervals, "name", "left_anti").select("name")
    return names.join(F.broadcast(idle), "name", "left_anti")


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Every row of ``captures(page_id, url, fetched_at)`` with its verdict.

    Returns ``page_id``, ``host``, ``fetched_at``, ``blocked``, and the most
    specific active entry as ``entry`` with its ``listed_at`` (null when none).
    An entry is active from ``listed_at`` until just before ``removed_at``, and
    covers its own host and all hosts below it.  Captures without a host or a
    time are not blocked.  Repeated captures are each judged.
    """
    intervals = validity_intervals(events)
    labels = F.split("host", r"\.")
    domains = F.expr("transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")
    rows = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at")
    # Captures of one host and time share a verdict, so a hot host is judged once per time.
    asked = rows.where("host <> '' and fetched_at is not null").select("host", "fetched_at").distinct()
    names = asked.withColumn("labels", labels).select("host", "fetched_at", F.explode(domains).alias("name"))
    if intervals.count() <= BROADCAST_ROWS:
        intervals = F.broadcast(intervals)
    else:
        names = _without_idle_names(names, intervals)
    active = (
        names.join(intervals, "name")
        .where("fetched_at >= listed_at and (removed_at is null or fetched_at < removed_at)")
        .groupBy("host", "fetched_at")
        .agg(F.max(F.struct(F.length("name").alias("n"), F.col("name"), "listed_at")).alias("entry"))
    )
    return rows.join(active, ["host", "fetched_at"], "left").select(
        "page_id", "host", "fetched_at", F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.name").alias("entry"), F.col("entry.listed_at").alias("listed_at"),
    )
