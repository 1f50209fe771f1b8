-- Per catalog document and kind with rules: assets covered, with a DO event,
-- and also linked.
WITH assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
),
base AS (
  SELECT DISTINCT docno_i, asset_kind FROM effectivity
  WHERE docno_i IN (SELECT docno_i FROM maintenance_document)
),
covered AS (
  SELECT DISTINCT a.asset_kind, a.asset_id, f.docno_i
  FROM assets a JOIN effectivity f ON f.asset_kind = a.asset_kind
  WHERE (f.type_code IS NULL OR f.type_code = a.type_code)
    AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
    AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
),
flags AS (
  SELECT c.*,
    EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO' AND e.asset_kind = c.asset_kind
            AND e.asset_id = c.asset_id AND e.docno_i = c.docno_i) AS has_event,
    EXISTS (SELECT 1 FROM event_effectivity_mapping m WHERE m.asset_kind = c.asset_kind
            AND m.asset_id = c.asset_id AND m.docno_i = c.docno_i) AS has_link
  FROM covered c
)
SELECT b.docno_i, b.asset_kind,
  count(f.asset_id) AS covered,
  count(f.asset_id) FILTER (WHERE f.has_event) AS with_event,
  count(f.asset_id) FILTER (WHERE f.has_event AND f.has_link) AS linked
FROM base b LEFT JOIN flags f ON f.docno_i = b.docno_i AND f.asset_kind = b.asset_kind
GROUP BY b.docno_i, b.asset_kind
