-- Coverage counted twice: over the rows dated before 2025, and over all rows.
WITH asset AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no, updated_at AS at FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no, updated_at FROM component
),
covered AS (
  SELECT DISTINCT r.docno_i, a.asset_kind, a.asset_id, a.at
  FROM effectivity r JOIN maintenance_document USING (docno_i) JOIN asset a
    ON a.asset_kind = r.asset_kind AND (r.type_code IS NULL OR r.type_code = a.type_code)
   AND (r.serial_from IS NULL OR r.serial_from <= a.serial_no) AND (r.serial_to IS NULL OR r.serial_to >= a.serial_no)
),
event AS (SELECT asset_kind, asset_id, docno_i, min(created_at) AS at FROM maintenance_event WHERE event_type = 'DO' GROUP BY ALL),
link AS (SELECT asset_kind, asset_id, docno_i, min(mapped_at) AS at FROM event_effectivity_mapping GROUP BY ALL),
pair AS (
  SELECT c.docno_i, c.asset_kind, c.at < '2025-01-01' AS c, e.at IS NOT NULL AS e, e.at IS NOT NULL AND l.at IS NOT NULL AS l,
         greatest(c.at, e.at) < '2025-01-01' AND e.at IS NOT NULL AS old_e,
         greatest(c.at, e.at, l.at) < '2025-01-01' AND e.at IS NOT NULL AND l.at IS NOT NULL AS old_l
  FROM covered c LEFT JOIN event e USING (asset_kind, asset_id, docno_i) LEFT JOIN link l USING (asset_kind, asset_id, docno_i)
)
SELECT docno_i, asset_kind, count(*) AS covered, count(*) FILTER (e) AS with_event, count(*) FILTER (l) AS linked,
       count(*) FILTER (c) AS old_covered, count(*) FILTER (old_e) AS old_with_event, count(*) FILTER (old_l) AS old_linked
FROM pair GROUP BY ALL
HAVING (covered, with_event, linked) <> (old_covered, old_with_event, old_linked)
