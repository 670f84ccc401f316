-- Market-clock slot of every scheduler run: interval start in Seoul time plus five minutes, seconds dropped.
SELECT run_id, date_trunc('minute', timezone('Asia/Seoul', interval_start) + INTERVAL 5 MINUTE) AS slot
FROM scheduler_runs
