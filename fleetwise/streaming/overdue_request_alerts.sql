-- Valid pairs without a DO event 30 days after their first request was received.
WITH request AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i, received_at FROM aircraft_requests
  UNION ALL SELECT 'ROTABLE', psn, docno_i, received_at FROM component_requests
),
now AS (SELECT asset_kind, max(received_at) AS latest FROM request GROUP BY 1),
pair AS (
  SELECT asset_kind, asset_id, docno_i, min(received_at) + INTERVAL 720 HOUR AS due_at FROM request
  WHERE docno_i IN (SELECT docno_i FROM maintenance_document)
    AND (asset_kind, asset_id) IN (SELECT ('AC', aircraftno_i) FROM aircraft UNION ALL SELECT ('ROTABLE', psn) FROM component)
  GROUP BY ALL
)
SELECT p.* FROM pair p JOIN now USING (asset_kind)
WHERE due_at <= latest AND NOT EXISTS (
  SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO' AND e.asset_kind = p.asset_kind
  AND e.asset_id = p.asset_id AND e.docno_i = p.docno_i AND e.created_at <= p.due_at)
