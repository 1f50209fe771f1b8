-- Request rows and distinct pairs per asset kind and validation outcome.
WITH rows AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i,
    aircraftno_i IN (SELECT aircraftno_i FROM aircraft) AS asset_known
  FROM aircraft_requests
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i, psn IN (SELECT psn FROM component) FROM component_requests
), judged AS (
  SELECT asset_kind, asset_id, docno_i,
    CASE
      WHEN docno_i IS NULL OR asset_id IS NULL THEN 'null_key'
      WHEN docno_i NOT IN (SELECT docno_i FROM maintenance_document) THEN 'unknown_document'
      WHEN NOT asset_known THEN 'unknown_asset'
      ELSE 'valid'
    END AS outcome
  FROM rows
)
SELECT asset_kind, outcome, count(*) AS n_rows,
       count(DISTINCT (coalesce(asset_id, -1), asset_id IS NULL, coalesce(docno_i, -1), docno_i IS NULL)) AS n_pairs
FROM judged
GROUP BY asset_kind, outcome
