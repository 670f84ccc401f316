-- Minute and right-closed five-minute label of every timed quote.
WITH t AS (
  SELECT *, trim(coalesce(cntr_tm, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS _t FROM minute_quotes
), p AS (
  SELECT *, length(_t) >= 14 AND regexp_full_match(substr(_t, 1, 14), '[0-9]{14}') AS _timed FROM t
), v AS (
  SELECT *,
    CASE WHEN _timed THEN CAST(substr(_t, 1, 4) AS INT) END AS _y,
    CASE WHEN _timed THEN CAST(substr(_t, 5, 2) AS INT) END AS _mo,
    CASE WHEN _timed THEN CAST(substr(_t, 7, 2) AS INT) END AS _d,
    CASE WHEN _timed THEN CAST(substr(_t, 9, 2) AS INT) END AS _h,
    CASE WHEN _timed THEN CAST(substr(_t, 11, 2) AS INT) END AS _mi,
    CASE WHEN _timed THEN CAST(substr(_t, 13, 2) AS INT) END AS _s
  FROM p
), ok AS (
  SELECT *,
    _timed AND _y >= 1 AND _mo BETWEEN 1 AND 12 AND _d >= 1 AND _h <= 23 AND _mi <= 59 AND _s <= 59
      AND _d <= CASE WHEN _mo = 2 THEN CASE WHEN (_y % 4 = 0 AND _y % 100 <> 0) OR _y % 400 = 0 THEN 29 ELSE 28 END
                     WHEN _mo IN (4, 6, 9, 11) THEN 30 ELSE 31 END AS _valid
  FROM v
), timed AS (
  SELECT *, CASE WHEN _valid THEN make_timestamp(_y, _mo, _d, _h, _mi, _s) END AS quote_time FROM ok
), m AS (
  SELECT quote_id, received_at, date_trunc('minute', quote_time) AS minute FROM timed WHERE quote_time IS NOT NULL
)
SELECT quote_id, received_at, minute,
  minute + to_minutes(CAST((5 - (extract(hour FROM minute) * 60 + extract(minute FROM minute)) % 5) % 5 AS BIGINT)) AS label
FROM m
