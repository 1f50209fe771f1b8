-- Events and links for documents issued in 2025 that are neither superseded nor cancelled.
WITH assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
),
links AS (
  SELECT DISTINCT a.asset_kind, a.asset_id, f.docno_i, f.effectivity_id
  FROM assets a JOIN effectivity f ON f.asset_kind = a.asset_kind
  WHERE f.docno_i IN (SELECT docno_i FROM maintenance_document
      WHERE issued_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        AND (status IS NULL OR status NOT IN ('SUPERSEDED', 'CANCELLED')))
    AND (f.type_code IS NULL OR f.type_code = a.type_code)
    AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
    AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)
)
SELECT DISTINCT 'maintenance_event' AS target, asset_kind, asset_id, docno_i, CAST(NULL AS BIGINT) AS effectivity_id
FROM links l WHERE NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
  AND e.asset_kind = l.asset_kind AND e.asset_id = l.asset_id AND e.docno_i = l.docno_i)
UNION ALL
SELECT 'event_effectivity_mapping', * FROM links l
WHERE NOT EXISTS (SELECT 1 FROM event_effectivity_mapping m WHERE m.asset_kind = l.asset_kind
  AND m.asset_id = l.asset_id AND m.docno_i = l.docno_i AND m.effectivity_id = l.effectivity_id)
