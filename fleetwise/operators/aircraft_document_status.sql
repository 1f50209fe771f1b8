-- Required, done, open and missing work per aircraft and document.
WITH assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no, aircraftno_i AS installed_on FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no, installed_on FROM component
  WHERE installed_on IN (SELECT aircraftno_i FROM aircraft)
),
needed AS (
  SELECT DISTINCT a.installed_on, a.asset_kind, a.asset_id, f.docno_i
  FROM assets a JOIN effectivity f ON f.asset_kind = a.asset_kind
  WHERE f.docno_i IN (SELECT docno_i FROM maintenance_document)
    AND (f.type_code IS NULL OR f.type_code = a.type_code)
    AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
    AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
),
first AS (
  SELECT asset_kind, asset_id, docno_i, status FROM maintenance_event WHERE event_type = 'DO'
  QUALIFY row_number() OVER (PARTITION BY asset_kind, asset_id, docno_i ORDER BY event_id, status) = 1
),
e AS (SELECT *, true AS found FROM first)
SELECT installed_on AS aircraftno_i, docno_i, count(*) AS required,
       count(*) FILTER (status = 'DONE') AS done,
       count(*) FILTER (found AND status IS DISTINCT FROM 'DONE') AS open,
       count(*) FILTER (found IS NULL) AS not_opened
FROM needed LEFT JOIN e USING (asset_kind, asset_id, docno_i)
GROUP BY installed_on, docno_i
