-- One asset's bars from a point in time on, newest first, at most 100.
SELECT * FROM bar_history
WHERE asset_code = '050000' AND market_time >= TIMESTAMP '2026-03-03 09:00:00'
ORDER BY market_time DESC, created_at DESC NULLS LAST
LIMIT 100
