-- Day and hour partition values derived from the wall-clock market time.
SELECT asset_type, asset_code, market_time, CAST(market_time AS DATE) AS partition_date,
  CAST(extract(hour FROM market_time) AS INT) AS partition_hour
FROM bar_history
