-- Rules that can never link an event, with the first failing check.
WITH assets AS (
  SELECT 'AC' AS asset_kind, type_code FROM aircraft
  UNION ALL SELECT 'ROTABLE', type_code FROM component
),
judged AS (
  SELECT f.effectivity_id,
    CASE
      WHEN f.docno_i NOT IN (SELECT docno_i FROM maintenance_document) THEN 'unknown_document'
      WHEN f.asset_kind IS NULL OR f.asset_kind NOT IN ('AC', 'ROTABLE') THEN 'bad_kind'
      WHEN f.serial_from > f.serial_to THEN 'inverted_range'
      WHEN f.type_code IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM assets a WHERE a.asset_kind = f.asset_kind AND a.type_code = f.type_code) THEN 'unknown_type'
    END AS reason
  FROM effectivity f
)
SELECT * FROM judged WHERE reason IS NOT NULL
