-- Deterministic entity ID and path-safe form of each configured universe code.
WITH c AS (
  SELECT asset_code, replace(replace(replace(trim(asset_code, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '|', ''), '/', ''), '_', '') AS part
  FROM universe_codes
)
SELECT asset_code,
  coalesce(part <> '', false) AS ok,
  CASE WHEN part <> '' THEN part || '_exchange_asset' END AS entity_id,
  CASE WHEN part <> '' THEN replace(replace(replace(replace(part || '_exchange_asset', '/', '_'), chr(92), '_'), ':', '_'), '|', '_') END AS safe_id
FROM c
