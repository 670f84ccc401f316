-- Bar keys held by more than one history row.
SELECT asset_type, asset_code, market_time, count(*) AS rows
FROM bar_history GROUP BY asset_type, asset_code, market_time HAVING count(*) > 1
