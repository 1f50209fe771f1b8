-- Rows a whole run adds per target and kind: new events, new links after
-- initialization, and the rejected request pairs.
WITH pairs AS (
  SELECT DISTINCT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i,
    aircraftno_i IN (SELECT aircraftno_i FROM aircraft) AS asset_known
  FROM aircraft_requests
  UNION ALL
  SELECT DISTINCT 'ROTABLE', psn, docno_i, psn IN (SELECT psn FROM component) FROM component_requests
), judged AS (
  SELECT *, docno_i IS NOT NULL AND asset_id IS NOT NULL
            AND docno_i IN (SELECT docno_i FROM maintenance_document) AND asset_known AS ok
  FROM pairs
), assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
), new_events AS (
  SELECT asset_kind, count(*) AS n FROM judged j WHERE ok AND NOT EXISTS (
    SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO' AND e.asset_kind = j.asset_kind
      AND e.asset_id = j.asset_id AND e.docno_i = j.docno_i)
  GROUP BY asset_kind
), new_links AS (
  SELECT j.asset_kind, count(*) AS n
  FROM judged j JOIN assets a ON a.asset_kind = j.asset_kind AND a.asset_id = j.asset_id
  JOIN effectivity f ON f.docno_i = j.docno_i AND f.asset_kind = j.asset_kind
  WHERE j.ok
    AND (f.type_code IS NULL OR f.type_code = a.type_code)
    AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
    AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
    AND NOT EXISTS (SELECT 1 FROM event_effectivity_mapping m WHERE m.asset_kind = j.asset_kind
      AND m.asset_id = j.asset_id AND m.docno_i = j.docno_i AND m.effectivity_id = f.effectivity_id)
  GROUP BY j.asset_kind
), rejects AS (
  SELECT asset_kind, count(*) AS n FROM judged WHERE NOT ok GROUP BY asset_kind
), kinds AS (SELECT unnest(['AC', 'ROTABLE']) AS asset_kind)
SELECT 'maintenance_event' AS target, k.asset_kind, coalesce(e.n, 0) AS rows_added
FROM kinds k LEFT JOIN new_events e USING (asset_kind)
UNION ALL
SELECT 'event_effectivity_mapping', k.asset_kind, coalesce(l.n, 0) FROM kinds k LEFT JOIN new_links l USING (asset_kind)
UNION ALL
SELECT 'rejected', k.asset_kind, coalesce(r.n, 0) FROM kinds k LEFT JOIN rejects r USING (asset_kind)
