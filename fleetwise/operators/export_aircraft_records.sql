-- One nested record for each aircraft.
WITH event AS (
  SELECT e.*, d.doc_ref FROM maintenance_event e LEFT JOIN maintenance_document d USING (docno_i) WHERE event_type = 'DO'
  QUALIFY row_number() OVER (PARTITION BY asset_kind, asset_id, docno_i ORDER BY event_id) = 1
)
SELECT a.aircraftno_i, a.operator_code, a.registration,
  coalesce((SELECT list({'psn': psn, 'part_number': part_number, 'serial_no': serial_no} ORDER BY psn)
            FROM component c WHERE c.installed_on = a.aircraftno_i), []) AS components,
  coalesce((SELECT list({'event_id': event_id, 'asset_kind': asset_kind, 'asset_id': asset_id, 'docno_i': docno_i,
                         'doc_ref': doc_ref, 'status': e.status, 'created_at': created_at} ORDER BY created_at, event_id)
            FROM event e LEFT JOIN component c ON e.asset_kind = 'ROTABLE' AND c.psn = e.asset_id
            WHERE CASE e.asset_kind WHEN 'AC' THEN e.asset_id ELSE c.installed_on END = a.aircraftno_i), []) AS events
FROM aircraft a
