-- The pair bound to the parameters: the earliest request (least request_id)
-- whose pair is valid and has no DO event yet.
WITH pick AS (
  SELECT r.docno_i, r.psn AS asset_id FROM component_requests r
  WHERE r.docno_i IN (SELECT docno_i FROM maintenance_document)
    AND r.psn IN (SELECT psn FROM component)
    AND NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
      AND e.asset_kind = 'ROTABLE' AND e.asset_id = r.psn AND e.docno_i = r.docno_i)
  ORDER BY r.request_id LIMIT 1
)
SELECT 'ROTABLE' AS asset_kind, asset_id, docno_i, 'DO' AS event_type FROM pick
