-- Per kind, the 20 documents with the most distinct valid requests.
WITH rows AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i FROM component_requests WHERE psn IN (SELECT psn FROM component)
), per_doc AS (
  SELECT asset_kind, docno_i, count(DISTINCT asset_id) AS n_pairs, count(*) AS n_rows
  FROM rows WHERE docno_i IN (SELECT docno_i FROM maintenance_document)
  GROUP BY asset_kind, docno_i
), ranked AS (
  SELECT asset_kind, CAST(row_number() OVER (PARTITION BY asset_kind ORDER BY n_pairs DESC, docno_i) AS INTEGER) AS rank,
         docno_i, n_pairs, n_rows
  FROM per_doc
)
SELECT * FROM ranked WHERE rank <= 20
