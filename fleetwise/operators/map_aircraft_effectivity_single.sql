-- The pair bound to the parameters: the earliest request (least request_id)
-- whose pair is valid and has no DO event yet.
WITH pick AS (
  SELECT r.docno_i, r.aircraftno_i AS asset_id FROM aircraft_requests r
  WHERE r.docno_i IN (SELECT docno_i FROM maintenance_document)
    AND r.aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
    AND NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
      AND e.asset_kind = 'AC' AND e.asset_id = r.aircraftno_i AND e.docno_i = r.docno_i)
  ORDER BY r.request_id LIMIT 1
)
SELECT 'AC' AS asset_kind, p.asset_id, p.docno_i, f.effectivity_id
FROM pick p
JOIN aircraft a ON a.aircraftno_i = p.asset_id
JOIN effectivity f ON f.docno_i = p.docno_i AND f.asset_kind = 'AC'
WHERE (f.type_code IS NULL OR f.type_code = a.type_code)
  AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
  AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
  AND NOT EXISTS (SELECT 1 FROM event_effectivity_mapping m WHERE m.asset_kind = 'AC'
    AND m.asset_id = p.asset_id AND m.docno_i = p.docno_i AND m.effectivity_id = f.effectivity_id)
