-- Rows, distinct pairs (nulls equal) and late rows per kind and UTC request day.
WITH rows AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i, requested_at, received_at FROM aircraft_requests
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i, requested_at, received_at FROM component_requests
)
SELECT asset_kind, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_rows,
  count(DISTINCT (coalesce(docno_i, -1), docno_i IS NULL, coalesce(asset_id, -1), asset_id IS NULL)) AS n_pairs,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 86400000000) AS n_late
FROM rows GROUP BY ALL
