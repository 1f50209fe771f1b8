-- Distinct unresolvable requests of both tables with the first reason.
WITH pairs AS (
  SELECT DISTINCT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i,
    aircraftno_i IN (SELECT aircraftno_i FROM aircraft) AS asset_known
  FROM aircraft_requests
  UNION ALL
  SELECT DISTINCT 'ROTABLE', psn, docno_i, psn IN (SELECT psn FROM component)
  FROM component_requests
), judged AS (
  SELECT asset_kind, asset_id, docno_i,
    CASE
      WHEN docno_i IS NULL OR asset_id IS NULL THEN 'null_key'
      WHEN NOT EXISTS (SELECT 1 FROM maintenance_document d WHERE d.docno_i = p.docno_i) THEN 'unknown_document'
      WHEN NOT asset_known THEN 'unknown_asset'
    END AS reason
  FROM pairs p
)
SELECT * FROM judged WHERE reason IS NOT NULL
