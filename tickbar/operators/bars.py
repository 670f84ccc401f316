"""Minutes to five-minute OHLCV bars.

Two feeds produce bars:

* the pushed quote feed (``minute_quotes``): many snapshots of the running
  minute.  ``resample_ohlcv`` keeps the latest snapshot per minute and builds
  bars in a single hash aggregation keyed by (asset, label); the per-minute
  choice is folded into that aggregation, so the plan has one exchange with a
  map-side partial aggregate even for an asset that carries a large share of
  all rows.
* landed minute-chart responses: each response is one row whose records stay
  in an array.  Dedupe, latest-per-minute and the seven trailing bars are array
  functions inside that row; only the choice of attempt per (slot, asset)
  groups rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbar.functions.numbers import clean_columns
from tickbar.functions.text import strip
from tickbar.functions.times import (
    add_minutes,
    bucket_label,
    compact_time,
    epoch_ntz,
    floor_minute,
    minute_of_day,
    parse_compact_time,
)
from tickbar.functions.numbers import finite, parsed_number_text
from tickbar.operators.cleaning import FIELD_ALIASES
from tickbar.sources.landed import with_minute_records, with_validation
from tickbar.spec import DEFAULT_SPEC, MarketSpec

BAR_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]


# --------------------------------------------------------------------------- #
# Bar rule shared by both feeds
# --------------------------------------------------------------------------- #
def bar_of_minutes(mins: Column) -> dict[str, Column]:
    """OHLCV of an array of minute structs sorted earliest first.

    First open, highest high, lowest low, last close, summed volume truncated
    to an integer.  ``rejected`` when any of these inputs is null
    or the volume does not fit a long integer.
    """
    n = F.size(mins)
    first = F.get(mins, 0)
    last = F.get(mins, n - 1)
    incomplete = F.exists(
        mins, lambda m: m["high"].isNull() | m["low"].isNull() | m["volume"].isNull()
    )
    volume = F.aggregate(mins, F.lit(0.0), lambda acc, m: acc + m["volume"]).try_cast("long")
    rejected = (n > 0) & (first["open"].isNull() | last["close"].isNull() | incomplete | volume.isNull())
    return {
        "n": n,
        "open_price": first["open"],
        "high_price": F.array_max(F.transform(mins, lambda m: m["high"])),
        "low_price": F.array_min(F.transform(mins, lambda m: m["low"])),
        "close_price": last["close"],
        "volume": F.when(~rejected & (n > 0), volume),
        "rejected": rejected,
    }


# --------------------------------------------------------------------------- #
# Pushed quote feed
# --------------------------------------------------------------------------- #
def timed_quotes(quotes: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Quotes with a trimmed code, bucketed to minute and label.

    Rows whose time does not parse keep a null minute and label.  They are not
    filtered here: a filter on the parsed time would be pushed below the parse
    and evaluate it twice, so callers drop them after aggregating instead.
    """
    t = parse_compact_time(quotes.withColumn("asset_code", strip(F.col("asset_code"))), "cntr_tm")
    return (
        t.select(
            "quote_id",
            "received_at",
            "asset_code",
            F.col("_ct_time").alias("quote_time"),
            *[F.col(c) for c in ("open_pric", "high_pric", "low_pric", "cur_prc", "trde_qty")],
        )
        .where(F.col("asset_code").isNotNull() & (F.col("asset_code") != ""))
        .withColumn("minute", floor_minute(F.col("quote_time")))
        # Never null: rows without a time get a placeholder label and no
        # minute, so they add nothing to any bar.  A non-nullable label keeps
        # joins from inferring a not-null filter that would be pushed below
        # the aggregation and evaluate the time parse twice.
        .withColumn("label", F.coalesce(bucket_label(F.col("minute"), spec.bucket_minutes), epoch_ntz()))
    )


def assign_buckets(quotes: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Each timed quote's minute and the right-closed bar label that owns it."""
    t = parse_compact_time(quotes, "cntr_tm")
    return (
        t.where(F.col("_ct_time").isNotNull())
        .select("quote_id", "received_at", floor_minute(F.col("_ct_time")).alias("minute"))
        .withColumn("label", bucket_label(F.col("minute"), spec.bucket_minutes))
    )


def with_snapshot_fields(df: DataFrame) -> DataFrame:
    """Add ``_open`` .. ``_volume``; open, high and low fall back to the last price."""
    cleaned = clean_columns(
        df,
        {"_o": "open_pric", "_h": "high_pric", "_l": "low_pric", "_close": "cur_prc", "_volume": "trde_qty"},
    )
    close = F.col("_close")
    return (
        cleaned.withColumn("_open", F.coalesce(F.col("_o"), close))
        .withColumn("_high", F.coalesce(F.col("_h"), close))
        .withColumn("_low", F.coalesce(F.col("_l"), close))
        .drop("_o", "_h", "_l")
    )


SNAPSHOT_FIELDS = ("open", "high", "low", "close", "volume")


def minute_winner_aggs(df: DataFrame, width: int) -> tuple[DataFrame, list[Column]]:
    """Per-offset latest-snapshot aggregates for an (asset, label) grouping.

    Offset j is how many minutes the minute lies before its label.  For each
    offset, ``max`` over a struct led by (second, NOT quote_id) keeps the
    latest snapshot of that minute, the smallest id winning a tie; rows of
    other offsets contribute null and are ignored.  Redelivered copies are
    equal structs, so they never count twice.
    """
    offset = F.pmod(minute_of_day(F.col("label")) - minute_of_day(F.col("minute")), F.lit(1440))
    snap = F.struct(
        F.second("quote_time").alias("sec"),
        F.bitwise_not(F.col("quote_id")).alias("rid"),
        *[F.col(f"_{n}").alias(n) for n in SNAPSHOT_FIELDS],
    )
    prepared = with_snapshot_fields(df).select("asset_code", "label", offset.alias("_offset"), snap.alias("_snap"))
    aggs = [F.max(F.when(F.col("_offset") == j, F.col("_snap"))).alias(f"_w{j}") for j in range(width)]
    return prepared, aggs


def minutes_from_winners(width: int) -> Column:
    """Array of present minute winners, earliest first (largest offset first)."""
    items = [F.col(f"_w{j}") for j in range(width - 1, -1, -1)]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def resample_ohlcv(quotes: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Five-minute OHLCV bars per asset from the pushed one-minute quote feed."""
    width = spec.bucket_minutes
    prepared, aggs = minute_winner_aggs(timed_quotes(quotes, spec), width)
    grouped = prepared.groupBy("asset_code", "label").agg(*aggs)
    bar = bar_of_minutes(minutes_from_winners(width))
    return (
        grouped.select(
            "asset_code",
            F.col("label").alias("market_time"),
            *[bar[c].alias(c) for c in BAR_COLUMNS],
            bar["rejected"].alias("_rejected"),
            bar["n"].alias("_n"),
        )
        .where((F.col("_n") > 0) & ~F.col("_rejected"))
        .drop("_rejected", "_n")
    )


# --------------------------------------------------------------------------- #
# Landed minute-chart responses
# --------------------------------------------------------------------------- #
def analyze_responses(responses: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Per response attempt: validation, timed records and the trailing bars.

    Adds ``success`` (usable and no impossible record time), ``deduped``
    (one record per exact time, earliest position), ``latest`` (one record per
    minute, latest second) and ``bars``: for each of the slot's trailing labels
    a struct with its status (bar, rejected or missing) and OHLCV values.
    """
    keys = sorted({k for aliases in FIELD_ALIASES.values() for k in aliases})
    recs = with_minute_records(with_validation(responses), ["cntr_tm", *keys])

    def texted(r: Column) -> Column:
        return F.struct(
            r["pos"].alias("pos"),
            strip(F.coalesce(r["record"].getItem("cntr_tm"), F.lit(""))).alias("text"),
            *[strip(F.replace(r["record"].getItem(k), F.lit(","), F.lit(""))).alias(f"t_{k}") for k in keys],
        )

    def parted(r: Column) -> Column:
        return F.struct(
            r["pos"].alias("pos"),
            r["text"].alias("text"),
            *[parsed_number_text(r[f"t_{k}"]).alias(f"v_{k}") for k in keys],
        )

    def timed(r: Column) -> Column:
        t = compact_time(r["text"])
        fields = {
            name: F.coalesce(*[finite(r[f"v_{k}"]) for k in aliases]) for name, aliases in FIELD_ALIASES.items()
        }
        return F.struct(
            r["pos"].alias("pos"),
            t["timed"].alias("timed"),
            t["bad"].alias("bad"),
            t["time"].alias("time"),
            *[c.alias(n) for n, c in fields.items()],
        )

    staged = F.transform(F.transform("records", texted), parted)
    df = recs.withColumn("_timed", F.transform(staged, timed))
    df = df.withColumn("bad_time", F.exists("_timed", lambda r: r["bad"]))
    df = df.withColumn("success", F.col("ok") & ~F.col("bad_time"))

    def keyed(r: Column) -> Column:
        minute = floor_minute(r["time"])
        return F.struct(
            minute.alias("minute"),
            (F.lit(59) - F.second(r["time"])).alias("sec_desc"),
            r["pos"].alias("pos"),
            r["time"].alias("time"),
            *[r[n].alias(n) for n in ("open", "high", "low", "close", "volume")],
        )

    kept = F.when(
        F.col("success"),
        F.array_sort(F.transform(F.filter("_timed", lambda r: r["timed"] & ~r["bad"]), keyed)),
    ).otherwise(F.array())
    df = df.withColumn("_sorted", kept)
    # Pair each record with its predecessor in (minute, latest second, position)
    # order.  Lambdas only read their own arguments: a column referenced inside
    # a lambda would be re-evaluated for every element.
    s_col = F.col("_sorted")
    shifted = F.when(F.size(s_col) == 0, s_col).otherwise(
        F.concat(F.array(F.get(s_col, F.lit(-1))), F.slice(s_col, 1, F.size(s_col) - 1))
    )
    df = df.withColumn("_pairs", F.arrays_zip(s_col.alias("cur"), shifted.alias("prev")))

    def first_of_run(field: str):
        firsts = F.filter("_pairs", lambda p: p["prev"].isNull() | (p["prev"][field] != p["cur"][field]))
        return F.transform(firsts, lambda p: p["cur"])

    df = df.withColumn("deduped", first_of_run("time")).withColumn("latest", first_of_run("minute"))
    width, step, n = spec.bucket_minutes, spec.step_minutes, spec.bars_per_run
    labels = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda k: F.struct(k.alias("k"), add_minutes(F.col("slot"), -k * step).alias("label")),
    )
    per_label = F.arrays_zip(labels.alias("at"), F.array_repeat(F.col("latest"), n).alias("minutes"))

    def bucket(z: Column) -> Column:
        label = z["at"]["label"]
        lo = add_minutes(label, -(width - 1))
        mins = F.filter(z["minutes"], lambda m: (m["minute"] >= lo) & (m["minute"] <= label))
        return F.struct(z["at"]["k"].alias("k"), label.alias("label"), mins.alias("mins"))

    def bar_at(b: Column) -> Column:
        bar = bar_of_minutes(b["mins"])
        status = F.when(bar["n"] == 0, F.lit("missing")).when(bar["rejected"], F.lit("rejected")).otherwise(F.lit("bar"))
        return F.struct(
            b["k"].alias("k"),
            b["label"].alias("label"),
            status.alias("status"),
            *[bar[c].alias(c) for c in BAR_COLUMNS],
        )

    df = df.withColumn("bars", F.transform(F.transform(per_label, bucket), bar_at))
    df = df.withColumn("error_text", F.coalesce(F.col("error"), F.col("reason"), F.lit("invalid_time")))
    return df.drop("_timed", "_sorted", "_pairs", "_json", "records")


def dedupe_quotes(responses: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """One record per exact timestamp within each response: the earliest in the list."""
    a = analyze_responses(responses, spec)
    return a.select("response_id", F.inline_outer("deduped")).where(F.col("pos").isNotNull()).select(
        "response_id", "pos", F.col("time").alias("quote_time")
    )


def latest_per_minute(responses: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """One record per minute within each response: the one with the latest second."""
    a = analyze_responses(responses, spec)
    return a.select("response_id", F.inline_outer("latest")).where(F.col("pos").isNotNull()).select(
        "response_id", "minute", "pos", F.col("time").alias("quote_time")
    )


def choose_attempts(analyzed: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Per (slot, asset_code as stored): the first successful attempt, else the last failure.

    ok: lowest attempt number, then lowest response_id, among successes.
    failed: highest attempt, then highest response_id, with its error text.
    ``payload`` columns of the chosen attempt ride along through the same
    aggregation, so no join back to the attempts is needed.
    """
    payload = payload or []
    carried = F.struct("response_id", *payload)
    order_ok = F.when(F.col("success"), F.struct("attempt", "response_id"))
    order_any = F.struct("attempt", "response_id")
    g = (
        analyzed.where(F.col("asset_code").isNotNull())
        .groupBy("slot", "asset_code")
        .agg(
            F.min_by(carried, order_ok).alias("_good"),
            F.max_by(F.struct("response_id", "error_text"), order_any).alias("_bad"),
        )
    )
    ok = F.col("_good").isNotNull()
    return g.select(
        "slot",
        "asset_code",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.col("_good.response_id")).otherwise(F.col("_bad.response_id")).alias("response_id"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("_bad.error_text")).alias("error"),
        *[F.col(f"_good.{p}").alias(p) for p in payload],
    )


def isolate_failures(responses: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Each asset's first successful attempt per slot; failed assets with their last error."""
    return choose_attempts(analyze_responses(responses, spec))


def chosen_outcomes(responses: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Chosen attempt per (slot, asset) with ``has_timed`` and the trailing ``bars``."""
    a = analyze_responses(responses, spec).withColumn("has_timed", F.size("deduped") > 0)
    return choose_attempts(a, ["has_timed", "bars"])


def missing_bars(responses: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Trailing labels an ok asset's chosen attempt does not cover; reported, never filled."""
    o = chosen_outcomes(responses, spec).where((F.col("status") == "ok") & F.col("has_timed"))
    return (
        o.select("slot", "asset_code", F.inline_outer("bars"))
        .where(F.col("k").isNotNull())
        .where(F.col("status") == "missing")
        .select("slot", "asset_code", "label")
    )
