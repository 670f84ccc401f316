-- Dense calendar from 2025-01-01 to 2028-12-31 with the session's open time.
SELECT CAST(d AS DATE) AS market_date, CAST(CASE WHEN s.market_date IS NULL THEN 0 ELSE 1 END AS INT) AS is_market_open,
  strftime(s.open_at, '%H:%M:%S') AS market_open_time
FROM range(DATE '2025-01-01', DATE '2029-01-01', INTERVAL 1 DAY) AS r(d)
LEFT JOIN exchange_sessions s ON s.market_date = CAST(d AS DATE)
