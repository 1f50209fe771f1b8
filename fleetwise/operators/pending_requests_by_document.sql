-- Per document and kind: valid requested pairs still without a DO event and
-- the earliest request time over their rows.
WITH rows AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i, requested_at FROM aircraft_requests
  WHERE aircraftno_i IN (SELECT aircraftno_i FROM aircraft)
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i, requested_at FROM component_requests
  WHERE psn IN (SELECT psn FROM component)
), pending AS (
  SELECT asset_kind, asset_id, docno_i, min(requested_at) AS first_at
  FROM rows r
  WHERE docno_i IN (SELECT docno_i FROM maintenance_document)
    AND NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
      AND e.asset_kind = r.asset_kind AND e.asset_id = r.asset_id AND e.docno_i = r.docno_i)
  GROUP BY asset_kind, asset_id, docno_i
)
SELECT docno_i, asset_kind, count(*) AS pending, min(first_at) AS oldest_requested_at
FROM pending GROUP BY docno_i, asset_kind
