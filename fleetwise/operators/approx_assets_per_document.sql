-- Distinct requested assets per document and kind over valid requests.
WITH rows AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i FROM component_requests WHERE psn IN (SELECT psn FROM component)
)
SELECT docno_i, asset_kind, CAST(count(DISTINCT asset_id) AS DOUBLE) AS approx_assets
FROM rows WHERE docno_i IN (SELECT docno_i FROM maintenance_document)
GROUP BY docno_i, asset_kind
