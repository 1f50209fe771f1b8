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
SELECT 'AC' AS asset_kind, asset_id, docno_i, 'DO' AS event_type FROM pick
