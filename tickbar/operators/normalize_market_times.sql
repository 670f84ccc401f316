-- Scheduler instants as Seoul wall-clock time floored to the minute.
SELECT run_id, date_trunc('minute', timezone('Asia/Seoul', interval_start)) AS interval_local,
  date_trunc('minute', timezone('Asia/Seoul', started_at)) AS started_local
FROM scheduler_runs
