-- Distinct valid requests of both tables with row counts, distinct request
-- ids and the first request time.
WITH rows AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i, request_id, requested_at FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i, request_id, requested_at FROM component_requests
  WHERE psn IN (SELECT psn FROM component)
)
SELECT asset_kind, asset_id, docno_i, count(*) AS n_rows,
       count(DISTINCT request_id) AS n_requests, min(requested_at) AS first_requested_at
FROM rows r
WHERE docno_i IN (SELECT docno_i FROM maintenance_document)
GROUP BY asset_kind, asset_id, docno_i
