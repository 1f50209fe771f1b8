-- Per rule: fleet assets it applies to and distinct events linked with it.
WITH assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
)
SELECT f.effectivity_id, f.docno_i, f.asset_kind,
  (SELECT count(*) FROM assets a WHERE a.asset_kind = f.asset_kind
     AND (f.type_code IS NULL OR f.type_code = a.type_code)
     AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
     AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)) AS matched_assets,
  (SELECT count(*) FROM (SELECT DISTINCT asset_kind, asset_id, docno_i FROM event_effectivity_mapping m
     WHERE m.effectivity_id = f.effectivity_id)) AS linked_rows
FROM effectivity f
