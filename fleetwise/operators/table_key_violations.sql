-- Null and repeated keys per table.
WITH k AS (
  SELECT 'maintenance_document' AS t, docno_i IS NULL AS is_null, CAST(docno_i AS VARCHAR) AS key FROM maintenance_document
  UNION ALL SELECT 'effectivity', effectivity_id IS NULL, CAST(effectivity_id AS VARCHAR) FROM effectivity
  UNION ALL SELECT 'aircraft', aircraftno_i IS NULL, CAST(aircraftno_i AS VARCHAR) FROM aircraft
  UNION ALL SELECT 'component', psn IS NULL, CAST(psn AS VARCHAR) FROM component
  UNION ALL SELECT 'aircraft_requests', request_id IS NULL, CAST(request_id AS VARCHAR) FROM aircraft_requests
  UNION ALL SELECT 'component_requests', request_id IS NULL, CAST(request_id AS VARCHAR) FROM component_requests
  UNION ALL SELECT 'maintenance_event', asset_kind IS NULL OR asset_id IS NULL OR docno_i IS NULL,
    concat_ws('|', asset_kind, asset_id, docno_i) FROM maintenance_event WHERE event_type = 'DO'
  UNION ALL SELECT 'event_effectivity_mapping',
    asset_kind IS NULL OR asset_id IS NULL OR docno_i IS NULL OR effectivity_id IS NULL,
    concat_ws('|', asset_kind, asset_id, docno_i, effectivity_id) FROM event_effectivity_mapping
), nulls AS (
  SELECT t AS table_name, 'null_key' AS problem, count(*) AS keys, count(*) AS rows FROM k WHERE is_null GROUP BY t
), reps AS (
  SELECT t, key, count(*) AS n FROM k WHERE NOT is_null GROUP BY t, key HAVING count(*) > 1
)
SELECT * FROM nulls
UNION ALL
SELECT t, 'repeated_key', count(*), sum(n)::BIGINT FROM reps GROUP BY t
