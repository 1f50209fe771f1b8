-- Open DO events with subtotals, by grouping sets.
WITH event AS (
  SELECT * FROM maintenance_event WHERE event_type = 'DO'
  QUALIFY row_number() OVER (PARTITION BY asset_kind, asset_id, docno_i ORDER BY event_id) = 1
),
work AS (
  SELECT a.aircraftno_i, a.operator_code, a.type_code, d.doc_kind, e.created_at
  FROM event e LEFT JOIN component c ON e.asset_kind = 'ROTABLE' AND c.psn = e.asset_id
  JOIN aircraft a ON a.aircraftno_i = CASE e.asset_kind WHEN 'AC' THEN e.asset_id ELSE c.installed_on END
  LEFT JOIN maintenance_document d USING (docno_i)
  WHERE e.status IS DISTINCT FROM 'DONE'
)
SELECT CASE grouping(operator_code, type_code, doc_kind)
         WHEN 7 THEN 'all' WHEN 3 THEN 'operator' WHEN 1 THEN 'type' WHEN 0 THEN 'kind' ELSE 'kind_only' END AS level,
       operator_code, type_code, doc_kind, count(*) AS open_events,
       count(DISTINCT aircraftno_i) AS n_aircraft, min(created_at) AS oldest_created_at
FROM work
GROUP BY GROUPING SETS ((), (operator_code), (operator_code, type_code), (operator_code, type_code, doc_kind), (doc_kind))
HAVING count(*) > 0
