-- Every DO event linked to every rule of its document and kind that applies
-- to its asset.
WITH ev AS (SELECT DISTINCT asset_kind, asset_id, docno_i FROM maintenance_event WHERE event_type = 'DO'),
assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
)
SELECT ev.asset_kind, ev.asset_id, ev.docno_i, f.effectivity_id
FROM ev
JOIN assets a ON a.asset_kind = ev.asset_kind AND a.asset_id = ev.asset_id
JOIN effectivity f ON f.docno_i = ev.docno_i AND f.asset_kind = ev.asset_kind
WHERE (f.type_code IS NULL OR f.type_code = a.type_code)
  AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
  AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
