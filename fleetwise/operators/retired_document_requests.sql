-- Per SUPERSEDED or CANCELLED document and kind: distinct valid requests and
-- how many of them have no DO event yet.
WITH rows AS (
  SELECT DISTINCT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT DISTINCT 'ROTABLE', psn, docno_i FROM component_requests WHERE psn IN (SELECT psn FROM component)
)
SELECT r.docno_i, r.asset_kind, d.status AS document_status, count(*) AS n_pairs,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
    AND e.asset_kind = r.asset_kind AND e.asset_id = r.asset_id AND e.docno_i = r.docno_i)) AS n_pending
FROM rows r JOIN maintenance_document d ON d.docno_i = r.docno_i
WHERE d.status IN ('SUPERSEDED', 'CANCELLED')
GROUP BY r.docno_i, r.asset_kind, d.status
