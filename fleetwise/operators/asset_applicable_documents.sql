-- The asset bound to the parameters: ROTABLE, the component of the earliest
-- valid component request without a DO event. Each catalog rule of its kind
-- that applies, with its event and link flags.
WITH pick AS (
  SELECT r.psn AS asset_id FROM component_requests r
  WHERE r.docno_i IN (SELECT docno_i FROM maintenance_document)
    AND r.psn IN (SELECT psn FROM component)
    AND NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO'
      AND e.asset_kind = 'ROTABLE' AND e.asset_id = r.psn AND e.docno_i = r.docno_i)
  ORDER BY r.request_id LIMIT 1
)
SELECT f.docno_i, f.effectivity_id,
  EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO' AND e.asset_kind = 'ROTABLE'
          AND e.asset_id = c.psn AND e.docno_i = f.docno_i) AS has_event,
  EXISTS (SELECT 1 FROM event_effectivity_mapping m WHERE m.asset_kind = 'ROTABLE' AND m.asset_id = c.psn
          AND m.docno_i = f.docno_i AND m.effectivity_id = f.effectivity_id) AS linked
FROM pick p JOIN component c ON c.psn = p.asset_id
JOIN effectivity f ON f.asset_kind = 'ROTABLE'
WHERE f.docno_i IN (SELECT docno_i FROM maintenance_document)
  AND (f.type_code IS NULL OR f.type_code = c.type_code)
  AND (f.serial_from IS NULL OR f.serial_from <= c.serial_no)
  AND (f.serial_to IS NULL OR f.serial_to >= c.serial_no)
