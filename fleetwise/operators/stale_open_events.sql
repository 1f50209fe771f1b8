-- DO events still OPEN or DEFERRED whose document is SUPERSEDED or CANCELLED.
SELECT e.event_id, e.asset_kind, e.asset_id, e.docno_i, e.status, d.status AS document_status, e.created_at
FROM maintenance_event e JOIN maintenance_document d ON d.docno_i = e.docno_i
WHERE e.event_type = 'DO' AND e.status IN ('OPEN', 'DEFERRED') AND d.status IN ('SUPERSEDED', 'CANCELLED')
