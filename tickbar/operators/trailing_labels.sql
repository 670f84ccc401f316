-- The seven labels each collection slot recomputes.
SELECT slot, CAST(k AS INT) AS k, slot - to_minutes(CAST(5 * k AS BIGINT)) AS label
FROM (SELECT DISTINCT slot FROM minute_responses), range(0, 7) AS r(k)
