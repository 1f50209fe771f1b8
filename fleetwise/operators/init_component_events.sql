-- New 'ROTABLE' DO events: distinct valid requests of component_requests without a DO event.
SELECT DISTINCT 'ROTABLE' AS asset_kind, r.psn AS asset_id, r.docno_i, 'DO' AS event_type
FROM component_requests r
WHERE r.docno_i IS NOT NULL AND r.psn IS NOT NULL
  AND EXISTS (SELECT 1 FROM maintenance_document d WHERE d.docno_i = r.docno_i)
  AND EXISTS (SELECT 1 FROM component a WHERE a.psn = r.psn)
  AND NOT EXISTS (
    SELECT 1 FROM maintenance_event e
    WHERE e.asset_kind = 'ROTABLE' AND e.event_type = 'DO'
      AND e.asset_id = r.psn AND e.docno_i = r.docno_i)
