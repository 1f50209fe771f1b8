-- Request ids loaded more than once, per table.
SELECT 'AC' AS asset_kind, request_id, count(*) AS n_copies FROM aircraft_requests GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'ROTABLE', request_id, count(*) FROM component_requests GROUP BY request_id HAVING count(*) > 1
