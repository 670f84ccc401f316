-- Whether each run's slot falls on an open trading day.
WITH s AS (SELECT run_id, date_trunc('minute', timezone('Asia/Seoul', r.interval_start) + INTERVAL 5 MINUTE) AS slot FROM scheduler_runs r)
SELECT s.run_id, s.slot,
  s.slot IS NOT NULL AND c.market_date IS NOT NULL AND coalesce(c.is_market_open = 1, false) AS allowed,
  CASE WHEN s.slot IS NULL THEN 'missing_schedule_slot' WHEN c.market_date IS NULL THEN 'missing_calendar_row'
       WHEN NOT coalesce(c.is_market_open = 1, false) THEN 'not_a_trading_day' ELSE 'open' END AS reason
FROM s LEFT JOIN market_calendar c ON c.market_date = CAST(s.slot AS DATE)
