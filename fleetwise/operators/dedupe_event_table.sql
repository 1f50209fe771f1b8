-- The event table with each DO natural key held once, by its least event_id.
SELECT * FROM maintenance_event e
WHERE e.event_type <> 'DO'
   OR e.event_id = (SELECT min(x.event_id) FROM maintenance_event x
                    WHERE x.event_type = 'DO' AND x.asset_kind = e.asset_kind
                      AND x.asset_id = e.asset_id AND x.docno_i = e.docno_i)
