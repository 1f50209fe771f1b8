-- Type codes that differ from their trimmed, upper-cased form.
WITH codes AS (
  SELECT 'AC' AS asset_kind, type_code FROM aircraft WHERE type_code IS NOT NULL
  UNION ALL SELECT 'ROTABLE', type_code FROM component WHERE type_code IS NOT NULL
)
SELECT asset_kind, type_code, upper(regexp_replace(type_code, '^\s+|\s+$', '', 'g')) AS clean_code,
       count(*) AS n_assets
FROM codes GROUP BY asset_kind, type_code
HAVING upper(regexp_replace(type_code, '^\s+|\s+$', '', 'g')) <> type_code
