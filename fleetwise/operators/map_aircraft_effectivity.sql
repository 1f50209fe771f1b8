-- New 'AC' links after initialization: every valid request then has a DO
-- event (existing or new), linked to each applicable rule of its document
-- unless the mapping already holds the link.
WITH valid AS (
  SELECT DISTINCT r.docno_i, r.aircraftno_i AS asset_id
  FROM aircraft_requests r
  WHERE r.docno_i IS NOT NULL AND r.aircraftno_i IS NOT NULL
    AND EXISTS (SELECT 1 FROM maintenance_document d WHERE d.docno_i = r.docno_i)
    AND EXISTS (SELECT 1 FROM aircraft a WHERE a.aircraftno_i = r.aircraftno_i)
)
SELECT 'AC' AS asset_kind, v.asset_id, v.docno_i, f.effectivity_id
FROM valid v
JOIN aircraft a ON a.aircraftno_i = v.asset_id
JOIN effectivity f ON f.docno_i = v.docno_i AND f.asset_kind = 'AC'
WHERE (f.type_code IS NULL OR f.type_code = a.type_code)
  AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
  AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
  AND NOT EXISTS (
    SELECT 1 FROM event_effectivity_mapping m
    WHERE m.asset_kind = 'AC' AND m.asset_id = v.asset_id
      AND m.docno_i = v.docno_i AND m.effectivity_id = f.effectivity_id)
