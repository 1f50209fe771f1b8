-- Per aircraft and document, installed components covered by the document
-- but without a DO event.
WITH covered AS (
  SELECT c.psn, c.installed_on, f.docno_i
  FROM component c JOIN effectivity f ON f.asset_kind = 'ROTABLE'
  WHERE f.docno_i IN (SELECT docno_i FROM maintenance_document)
    AND (f.type_code IS NULL OR f.type_code = c.type_code)
    AND (f.serial_from IS NULL OR f.serial_from <= c.serial_no)
    AND (f.serial_to IS NULL OR f.serial_to >= c.serial_no)
  GROUP BY ALL
)
SELECT installed_on AS aircraftno_i, docno_i, count(*) AS n_components, list_sort(list(psn)) AS psns
FROM covered v
WHERE installed_on IN (SELECT aircraftno_i FROM aircraft)
  AND NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
    AND e.asset_kind = 'ROTABLE' AND e.asset_id = v.psn AND e.docno_i = v.docno_i)
GROUP BY installed_on, docno_i
