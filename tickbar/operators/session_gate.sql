-- Whether bar collection may run in each run's slot.
WITH s AS (SELECT run_id, date_trunc('minute', timezone('Asia/Seoul', r.interval_start) + INTERVAL 5 MINUTE) AS slot FROM scheduler_runs r),
g AS (
  SELECT s.run_id, s.slot,
    CASE WHEN s.slot IS NULL THEN 'missing_schedule_slot' WHEN c.market_date IS NULL THEN 'missing_calendar_row'
         WHEN NOT coalesce(c.is_market_open = 1, false) THEN 'not_a_trading_day'
         WHEN extract(hour FROM s.slot) * 60 + extract(minute FROM s.slot) < 540
           OR extract(hour FROM s.slot) * 60 + extract(minute FROM s.slot) > 930 THEN 'outside_market_window'
         WHEN extract(hour FROM s.slot) * 60 + extract(minute FROM s.slot) BETWEEN 921 AND 929
           THEN 'closing_duplicate_window_1521_1529'
         ELSE 'market_window' END AS reason
  FROM s LEFT JOIN market_calendar c ON c.market_date = CAST(s.slot AS DATE))
SELECT run_id, slot, reason = 'market_window' AS allowed, reason FROM g
