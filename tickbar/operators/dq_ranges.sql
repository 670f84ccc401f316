-- History rows per day with a non-positive close or a negative volume.
SELECT partition_date,
  count(*) FILTER (WHERE close_price <= 0) AS bad_close,
  count(*) FILTER (WHERE volume < 0) AS bad_volume,
  count(*) FILTER (WHERE close_price <= 0 OR volume < 0) AS range_errors
FROM bar_history GROUP BY partition_date
