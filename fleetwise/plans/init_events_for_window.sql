-- New DO events for requests received in [2025-01-01, 2025-07-01) UTC, both
-- request tables, against the events existing before the window.
WITH rows AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i, received_at FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i, received_at FROM component_requests WHERE psn IN (SELECT psn FROM component)
)
SELECT DISTINCT asset_kind, asset_id, docno_i, 'DO' AS event_type
FROM rows r
WHERE received_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND docno_i IN (SELECT docno_i FROM maintenance_document)
  AND NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
    AND e.asset_kind = r.asset_kind AND e.asset_id = r.asset_id AND e.docno_i = r.docno_i)
