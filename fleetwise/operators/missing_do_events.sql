-- (asset, document) pairs covered by a catalog rule but lacking a DO event.
WITH assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
),
covered AS (
  SELECT a.asset_kind, a.asset_id, f.docno_i, count(*) AS n_rules
  FROM assets a JOIN effectivity f ON f.asset_kind = a.asset_kind
  WHERE f.docno_i IN (SELECT docno_i FROM maintenance_document)
    AND (f.type_code IS NULL OR f.type_code = a.type_code)
    AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
    AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
  GROUP BY ALL
)
SELECT * FROM covered c
WHERE NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
  AND e.asset_kind = c.asset_kind AND e.asset_id = c.asset_id AND e.docno_i = c.docno_i)
