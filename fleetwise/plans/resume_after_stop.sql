-- Everything one uninterrupted run adds: new event keys (effectivity_id
-- null) and new link keys.
WITH pairs AS (
  SELECT DISTINCT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT DISTINCT 'ROTABLE', psn, docno_i FROM component_requests WHERE psn IN (SELECT psn FROM component)
), valid AS (
  SELECT * FROM pairs WHERE docno_i IN (SELECT docno_i FROM maintenance_document)
), assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
)
SELECT 'maintenance_event' AS target, v.asset_kind, v.asset_id, v.docno_i, CAST(NULL AS BIGINT) AS effectivity_id
FROM valid v WHERE NOT EXISTS (
  SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO' AND e.asset_kind = v.asset_kind
    AND e.asset_id = v.asset_id AND e.docno_i = v.docno_i)
UNION ALL
SELECT 'event_effectivity_mapping', v.asset_kind, v.asset_id, v.docno_i, f.effectivity_id
FROM valid v JOIN assets a ON a.asset_kind = v.asset_kind AND a.asset_id = v.asset_id
JOIN effectivity f ON f.docno_i = v.docno_i AND f.asset_kind = v.asset_kind
WHERE (f.type_code IS NULL OR f.type_code = a.type_code)
  AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
  AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
  AND NOT EXISTS (SELECT 1 FROM event_effectivity_mapping m WHERE m.asset_kind = v.asset_kind
    AND m.asset_id = v.asset_id AND m.docno_i = v.docno_i AND m.effectivity_id = f.effectivity_id)
