-- Pending requests and open or deferred DO events of superseded documents whose chain of
-- replacements ends at a document in force, with that document.
WITH RECURSIVE last AS (
  SELECT docno_i, replaced_by FROM document_replacement
  QUALIFY row_number() OVER (PARTITION BY docno_i ORDER BY recorded_at DESC, replacement_id DESC) = 1
),
walk AS (
  SELECT d.docno_i AS docno_i, last.replaced_by AS at, [d.docno_i] AS passed
  FROM maintenance_document d JOIN last USING (docno_i) WHERE d.status = 'SUPERSEDED'
  UNION ALL
  SELECT w.docno_i, last.replaced_by, list_append(w.passed, w.at)
  FROM walk w JOIN maintenance_document d ON d.docno_i = w.at AND d.status = 'SUPERSEDED' JOIN last ON last.docno_i = w.at
  WHERE NOT list_contains(w.passed, w.at)
),
ends AS (
  SELECT DISTINCT w.docno_i, w.at AS new_docno_i FROM walk w JOIN maintenance_document d ON d.docno_i = w.at
  WHERE d.status IS NULL OR d.status NOT IN ('SUPERSEDED', 'CANCELLED')
),
asset AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
),
request AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i FROM aircraft_requests
  UNION SELECT 'ROTABLE', psn, docno_i FROM component_requests
),
event AS (
  SELECT asset_kind, asset_id, docno_i, status FROM maintenance_event WHERE event_type = 'DO'
  QUALIFY row_number() OVER (PARTITION BY asset_kind, asset_id, docno_i ORDER BY event_id) = 1
),
work AS (
  SELECT r.*, 'request' AS source FROM request r ANTI JOIN event e USING (asset_kind, asset_id, docno_i)
  UNION ALL
  SELECT asset_kind, asset_id, docno_i, 'event' FROM event WHERE status IN ('OPEN', 'DEFERRED')
)
SELECT w.asset_kind, w.asset_id, w.docno_i, ends.new_docno_i, w.source,
       EXISTS (SELECT 1 FROM event e WHERE e.asset_kind = w.asset_kind AND e.asset_id = w.asset_id
               AND e.docno_i = ends.new_docno_i) AS had_event,
       (SELECT count(*) FROM effectivity r
        WHERE r.asset_kind = w.asset_kind AND r.docno_i = ends.new_docno_i
          AND (r.type_code IS NULL OR r.type_code = a.type_code)
          AND (r.serial_from IS NULL OR r.serial_from <= a.serial_no)
          AND (r.serial_to IS NULL OR r.serial_to >= a.serial_no)) AS n_rules
FROM work w JOIN ends USING (docno_i) JOIN asset a USING (asset_kind, asset_id)
