-- Waiting pairs counted anew for every day between the first and last change of a kind.
WITH request AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, docno_i, min(requested_at) AS asked
  FROM aircraft_requests r WHERE EXISTS (SELECT 1 FROM aircraft a WHERE a.aircraftno_i = r.aircraftno_i) GROUP BY ALL
  UNION ALL
  SELECT 'ROTABLE', psn, docno_i, min(requested_at)
  FROM component_requests r WHERE EXISTS (SELECT 1 FROM component a WHERE a.psn = r.psn) GROUP BY ALL
),
opening AS (
  SELECT asset_kind, asset_id, docno_i, min(created_at) AS opened FROM maintenance_event WHERE event_type = 'DO' GROUP BY ALL
),
wait AS (
  SELECT r.asset_kind, r.asked::DATE AS entered, o.opened::DATE AS cleared
  FROM request r JOIN maintenance_document d USING (docno_i) LEFT JOIN opening o USING (asset_kind, asset_id, docno_i)
  WHERE o.opened IS NULL OR o.opened > r.asked
),
span AS (SELECT asset_kind, min(least(entered, cleared)) AS a, max(greatest(entered, cleared)) AS b FROM wait GROUP BY 1),
day AS (SELECT asset_kind, unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT d.asset_kind, d.day,
       count(*) FILTER (entered = day) AS entered, count(*) FILTER (cleared = day) AS cleared,
       count(*) FILTER (entered <= day) - count(*) FILTER (cleared <= day) AS backlog
FROM day d JOIN wait w USING (asset_kind) GROUP BY ALL
