-- DO natural keys stored more than once, the id to keep and the ids to drop.
SELECT asset_kind, asset_id, docno_i, count(*) AS n_events, min(event_id) AS keep_event_id,
       list_sort(list(event_id))[2:] AS drop_event_ids
FROM maintenance_event
WHERE event_type = 'DO'
GROUP BY asset_kind, asset_id, docno_i
HAVING count(*) > 1
