-- One quality verdict per history day (no gap threshold).
WITH days AS (SELECT DISTINCT partition_date FROM bar_history),
nulls AS (SELECT partition_date, count(*) FILTER (WHERE asset_code IS NULL) + count(*) FILTER (WHERE market_time IS NULL)
            + count(*) FILTER (WHERE close_price IS NULL) AS n FROM bar_history GROUP BY 1),
dups AS (SELECT CAST(market_time AS DATE) AS d, count(*) AS n FROM (
            SELECT asset_type, asset_code, market_time FROM bar_history GROUP BY 1, 2, 3 HAVING count(*) > 1)
         WHERE market_time IS NOT NULL GROUP BY 1),
ranges AS (SELECT partition_date, count(*) FILTER (WHERE close_price <= 0 OR volume < 0) AS n FROM bar_history GROUP BY 1),
gd AS (
  SELECT DISTINCT h.partition_date, h.asset_code FROM bar_history h
  JOIN market_calendar c ON c.market_date = h.partition_date AND c.is_market_open = 1 WHERE h.asset_code IS NOT NULL),
present AS (
  SELECT CAST(market_time AS DATE) AS d, asset_code, count(DISTINCT market_time) AS n FROM bar_history
  WHERE date_trunc('minute', market_time) = market_time
    AND extract(hour FROM market_time) * 60 + extract(minute FROM market_time) IN (SELECT unnest(list_concat(range(540, 925, 5), [930])) AS m)
  GROUP BY 1, 2),
gaps AS (SELECT gd.partition_date, max((78 - coalesce(p.n, 0)) / 78.0) AS g FROM gd
         LEFT JOIN present p ON p.d = gd.partition_date AND p.asset_code = gd.asset_code GROUP BY 1)
SELECT days.partition_date,
  CAST(coalesce(nulls.n, 0) AS BIGINT) AS nulls, CAST(coalesce(dups.n, 0) AS BIGINT) AS duplicate_keys,
  CAST(coalesce(ranges.n, 0) AS BIGINT) AS range_errors, gaps.g AS max_gap_ratio,
  coalesce(nulls.n, 0) = 0 AND coalesce(dups.n, 0) = 0 AND coalesce(ranges.n, 0) = 0 AS passed
FROM days LEFT JOIN nulls USING (partition_date) LEFT JOIN dups ON dups.d = days.partition_date
  LEFT JOIN ranges USING (partition_date) LEFT JOIN gaps USING (partition_date)
