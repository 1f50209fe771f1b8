-- New 'AC' DO events: distinct valid requests of aircraft_requests without a DO event.
SELECT DISTINCT 'AC' AS asset_kind, r.aircraftno_i AS asset_id, r.docno_i, 'DO' AS event_type
FROM aircraft_requests r
WHERE r.docno_i IS NOT NULL AND r.aircraftno_i IS NOT NULL
  AND EXISTS (SELECT 1 FROM maintenance_document d WHERE d.docno_i = r.docno_i)
  AND EXISTS (SELECT 1 FROM aircraft a WHERE a.aircraftno_i = r.aircraftno_i)
  AND NOT EXISTS (
    SELECT 1 FROM maintenance_event e
    WHERE e.asset_kind = 'AC' AND e.event_type = 'DO'
      AND e.asset_id = r.aircraftno_i AND e.docno_i = r.docno_i)
