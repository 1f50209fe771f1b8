-- Each request with the last replacement record of its document at that time.
WITH request AS (
  SELECT DISTINCT 'AC' AS asset_kind, request_id, aircraftno_i AS asset_id, docno_i, requested_at FROM aircraft_requests
  UNION ALL SELECT DISTINCT 'ROTABLE', request_id, psn, docno_i, requested_at FROM component_requests
)
SELECT r.asset_kind, r.request_id, r.asset_id, r.docno_i, p.replacement_id, p.replaced_by
FROM request r JOIN document_replacement p ON p.docno_i = r.docno_i AND p.recorded_at <= r.requested_at
QUALIFY row_number() OVER (PARTITION BY r.asset_kind, r.request_id ORDER BY p.recorded_at DESC, p.replacement_id DESC) = 1
