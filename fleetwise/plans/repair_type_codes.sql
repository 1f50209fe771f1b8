-- Links that the rules give with clean type codes, but not with those written, nor stored yet.
-- The white space listed is that of Unicode.
WITH space AS (SELECT string_agg(chr(c), '') AS s FROM unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195,
  8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) AS x(c)),
asset AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, upper(trim(type_code, s)) AS clean, serial_no FROM aircraft, space
  UNION ALL SELECT 'ROTABLE', psn, type_code, upper(trim(type_code, s)), serial_no FROM component, space
)
SELECT DISTINCT e.asset_kind, e.asset_id, e.docno_i, r.effectivity_id
FROM maintenance_event e JOIN asset a USING (asset_kind, asset_id), effectivity r, space
WHERE e.event_type = 'DO' AND r.docno_i = e.docno_i AND r.asset_kind = e.asset_kind
  AND upper(trim(r.type_code, s)) = a.clean AND r.type_code <> a.type_code
  AND (r.serial_from IS NULL OR r.serial_from <= a.serial_no) AND (r.serial_to IS NULL OR r.serial_to >= a.serial_no)
  AND NOT EXISTS (SELECT 1 FROM event_effectivity_mapping m WHERE m.asset_kind = e.asset_kind
    AND m.asset_id = e.asset_id AND m.docno_i = e.docno_i AND m.effectivity_id = r.effectivity_id)
