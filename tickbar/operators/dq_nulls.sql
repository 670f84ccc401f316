-- Nulls of the required bar fields per history day.
SELECT partition_date, column_name, null_count FROM (
  SELECT partition_date, 'asset_code' AS column_name, count(*) FILTER (WHERE asset_code IS NULL) AS null_count FROM bar_history GROUP BY 1
  UNION ALL
  SELECT partition_date, 'market_time', count(*) FILTER (WHERE market_time IS NULL) FROM bar_history GROUP BY 1
  UNION ALL
  SELECT partition_date, 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM bar_history GROUP BY 1
)
