-- Share of the 78 in-session labels each asset misses on each open history day.
WITH days AS (
  SELECT DISTINCT h.partition_date, h.asset_code FROM bar_history h
  JOIN market_calendar c ON c.market_date = h.partition_date AND c.is_market_open = 1
  WHERE h.asset_code IS NOT NULL
), present AS (
  SELECT CAST(market_time AS DATE) AS d, asset_code, count(DISTINCT market_time) AS n FROM bar_history
  WHERE date_trunc('minute', market_time) = market_time
    AND extract(hour FROM market_time) * 60 + extract(minute FROM market_time) IN (SELECT unnest(list_concat(range(540, 925, 5), [930])) AS m)
  GROUP BY 1, 2
)
SELECT days.partition_date, days.asset_code, CAST(78 - coalesce(p.n, 0) AS BIGINT) AS missing,
  (78 - coalesce(p.n, 0)) / 78.0 AS gap_ratio
FROM days LEFT JOIN present p ON p.d = days.partition_date AND p.asset_code = days.asset_code
