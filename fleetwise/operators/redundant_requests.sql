-- Valid requests made when their DO event already existed.
WITH rows AS (
  SELECT 'AC' AS asset_kind, request_id, aircraftno_i AS asset_id, docno_i, requested_at FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT 'ROTABLE', request_id, psn, docno_i, requested_at FROM component_requests
  WHERE psn IN (SELECT psn FROM component)
)
SELECT r.asset_kind, r.request_id, r.asset_id, r.docno_i, min(e.event_id) AS event_id
FROM rows r JOIN maintenance_event e
  ON e.event_type = 'DO' AND e.asset_kind = r.asset_kind AND e.asset_id = r.asset_id
 AND e.docno_i = r.docno_i AND e.created_at <= r.requested_at
WHERE r.docno_i IN (SELECT docno_i FROM maintenance_document)
GROUP BY r.asset_kind, r.request_id, r.asset_id, r.docno_i
