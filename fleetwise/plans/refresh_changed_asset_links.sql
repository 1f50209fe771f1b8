-- Links of assets updated since 2026-01-01 that the rules add to the mapping or take from it.
WITH assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no, updated_at FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no, updated_at FROM component
),
changed AS (SELECT asset_kind, asset_id FROM assets WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
wanted AS (
  SELECT DISTINCT e.asset_kind, e.asset_id, e.docno_i, f.effectivity_id
  FROM maintenance_event e
  JOIN assets a ON a.asset_kind = e.asset_kind AND a.asset_id = e.asset_id
  JOIN effectivity f ON f.docno_i = e.docno_i AND f.asset_kind = e.asset_kind
  WHERE e.event_type = 'DO' AND (e.asset_kind, e.asset_id) IN (SELECT (asset_kind, asset_id) FROM changed)
    AND (f.type_code IS NULL OR f.type_code = a.type_code)
    AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
    AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
),
held AS (
  SELECT DISTINCT asset_kind, asset_id, docno_i, effectivity_id FROM event_effectivity_mapping
  WHERE (asset_kind, asset_id) IN (SELECT (asset_kind, asset_id) FROM changed)
)
SELECT 'add' AS action, * FROM (SELECT * FROM wanted EXCEPT SELECT * FROM held)
UNION ALL SELECT 'remove', * FROM (SELECT * FROM held EXCEPT SELECT * FROM wanted)
