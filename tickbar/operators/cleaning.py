"""Row-level cleaning of quotes, scheduler times and listing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbar.functions.numbers import clean_number, first_parsed
from tickbar.functions.text import strip
from tickbar.functions.times import floor_minute, instant_to_wall, parse_compact_time
from tickbar.spec import DEFAULT_SPEC, MarketSpec

# Vendor key aliases per bar field, highest priority first.  Different broker
# endpoints name the same field differently; the first one that parses wins.
OPEN_KEYS = ("open", "open_pric", "opn_prc", "stck_oprc", "cur_prc")
HIGH_KEYS = ("high", "high_pric", "hg_prc", "stck_hgpr", "cur_prc")
LOW_KEYS = ("low", "low_pric", "lw_prc", "stck_lwpr", "cur_prc")
CLOSE_KEYS = ("close", "close_pric", "cls_prc", "cur_prc", "stck_clpr")
VOLUME_KEYS = ("volume", "trde_qty", "acml_vol", "cntr_qty", "acc_trde_qty")

FIELD_ALIASES = {
    "open": OPEN_KEYS,
    "high": HIGH_KEYS,
    "low": LOW_KEYS,
    "close": CLOSE_KEYS,
    "volume": VOLUME_KEYS,
}

QUOTE_FIELDS = {
    "open": "open_pric",
    "high": "high_pric",
    "low": "low_pric",
    "close": "cur_prc",
    "volume": "trde_qty",
}


def clean_numbers(quotes: DataFrame) -> DataFrame:
    """Quote feed price and volume strings as doubles, unparsable as null."""
    return quotes.select(
        "quote_id",
        "received_at",
        *[clean_number(F.col(src)).alias(dst) for dst, src in QUOTE_FIELDS.items()],
    )


def resolve_fields(record) -> dict:
    """Open, high, low, close and volume of one string-map record."""
    return {
        "open": first_parsed(record, OPEN_KEYS),
        "high": first_parsed(record, HIGH_KEYS),
        "low": first_parsed(record, LOW_KEYS),
        "close": first_parsed(record, CLOSE_KEYS),
        "volume": first_parsed(record, VOLUME_KEYS),
    }


def resolve_quote_fields(records: DataFrame) -> DataFrame:
    """Map each minute-chart record's vendor keys to the five bar fields."""
    fields = resolve_fields(F.col("record"))
    return records.select("response_id", "pos", *[c.alias(n) for n, c in fields.items()])


def parse_quote_times(quotes: DataFrame) -> DataFrame:
    """Compact contract times to market-clock timestamps.

    Rows without 14 leading digits are dropped; digits that are no real
    date-time keep the row with a null time and ``bad_time``.
    """
    t = parse_compact_time(quotes, "cntr_tm")
    return t.where("_ct_timed").select(
        "quote_id",
        "received_at",
        F.col("_ct_time").alias("quote_time"),
        F.col("_ct_bad").alias("bad_time"),
    )


def normalize_market_times(runs: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Scheduler instants as market wall-clock time floored to the minute."""
    return runs.select(
        "run_id",
        floor_minute(instant_to_wall(F.col("interval_start"), spec.time_zone)).alias("interval_local"),
        floor_minute(instant_to_wall(F.col("started_at"), spec.time_zone)).alias("started_local"),
    )


def _pick(record, first: str, second: str):
    """``first`` unless absent, null or empty; then ``second``.  No trimming."""
    a = record.getItem(first)
    return F.when(a.isNotNull() & (a != F.lit("")), a).otherwise(record.getItem(second))


def normalize_listings(records: DataFrame) -> DataFrame:
    """Code and name of each listing record; records with either blank skipped."""
    code = strip(_pick(F.col("record"), "code", "stk_cd"))
    name = strip(_pick(F.col("record"), "name", "stk_nm"))
    keep = [c for c in ("page_id", "fetched_at", "pos", "record") if c in records.columns]
    return records.select(*keep, code.alias("asset_code"), name.alias("asset_name")).where(
        (F.col("asset_code") != "") & (F.col("asset_name") != "")
    )


def asset_type(record) -> "F.Column":
    """ETF by market name, else BOND by kind "B", else STOCK; case-insensitive."""
    market = F.upper(F.coalesce(record.getItem("marketName"), F.lit("")))
    kind = F.upper(F.coalesce(record.getItem("kind"), F.lit("")))
    return (
        F.when(market.contains("ETF"), F.lit("ETF"))
        .when(kind == "B", F.lit("BOND"))
        .otherwise(F.lit("STOCK"))
    )


def classify_assets(records: DataFrame) -> DataFrame:
    return records.select("page_id", "pos", asset_type(F.col("record")).alias("asset_type"))


def select_targets(master: DataFrame) -> DataFrame:
    """Tradable target assets ordered by code; an empty result is an error."""
    code = strip(F.col("asset_code"))
    kind = strip(F.col("asset_type"))
    targets = (
        master.where((F.col("is_tradable") == 1) & (F.col("is_target") == 1) & (code != ""))
        .select(
            F.when(kind.isNull() | (kind == ""), F.lit("STOCK")).otherwise(kind).alias("asset_type"),
            code.alias("asset_code"),
        )
        .orderBy("asset_code")
    )
    if targets.isEmpty():
        raise ValueError("no tradable target assets in the asset master")
    return targets


def add_partition_columns(bars: DataFrame) -> DataFrame:
    """Day and hour partition values from the wall-clock market time."""
    return bars.select(
        "asset_type",
        "asset_code",
        "market_time",
        F.to_date("market_time").alias("partition_date"),
        F.hour("market_time").alias("partition_hour"),
    )


def with_partitions(bars: DataFrame) -> DataFrame:
    """Replace or add the partition columns derived from ``market_time``."""
    return bars.withColumn("partition_date", F.to_date("market_time")).withColumn(
        "partition_hour", F.hour("market_time")
    )


def assign_entity_ids(codes: DataFrame, source: str = "exchange", entity: str = "asset") -> DataFrame:
    """Deterministic entity ID ``code_source_type`` and its path-safe form.

    Each part is trimmed and loses every '|', '/' and '_'; a part that ends up
    null or empty rejects the row.  It is not a hash.
    """
    parts = [F.col("asset_code"), F.lit(source), F.lit(entity)]
    cleaned = [F.translate(strip(p), "|/_", "") for p in parts]
    ok = F.lit(True)
    for c in cleaned:
        ok = ok & c.isNotNull() & (c != "")
    ok = F.coalesce(ok, F.lit(False))
    entity_id = F.when(ok, F.concat_ws("_", *cleaned))
    safe = F.translate(entity_id, "/\\:|", "____")
    return codes.select(
        "asset_code", ok.alias("ok"), entity_id.alias("entity_id"), safe.alias("safe_id")
    )


def clean_universe(universe: DataFrame) -> DataFrame:
    """Distinct trimmed universe codes without nulls and empty strings."""
    code = strip(F.col("asset_code"))
    return universe.select(code.alias("asset_code")).where(F.col("asset_code") != "").distinct()


def flag_universe(listings: DataFrame, universe: DataFrame) -> DataFrame:
    """``is_target`` 1 when the cleaned listing code is in the universe.

    The universe is distinct before the join, so repeated universe codes never
    duplicate listing rows; the join strategy (broadcast or shuffle) is left to
    the optimizer's measured sizes.
    """
    u = clean_universe(universe).withColumn("_hit", F.lit(1))
    joined = listings.join(u, on="asset_code", how="left")
    return joined.withColumn("is_target", F.coalesce(F.col("_hit"), F.lit(0))).drop("_hit")
