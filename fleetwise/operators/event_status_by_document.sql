-- DO events per document and kind by status, one per natural key (the
-- earliest event of the key).
WITH kept AS (
  SELECT * FROM maintenance_event e
  WHERE e.event_type = 'DO'
    AND e.event_id = (SELECT min(x.event_id) FROM maintenance_event x
                      WHERE x.event_type = 'DO' AND x.asset_kind = e.asset_kind
                        AND x.asset_id = e.asset_id AND x.docno_i = e.docno_i)
)
SELECT docno_i, asset_kind, count(*) AS n_events,
  count(*) FILTER (WHERE status = 'OPEN') AS n_open,
  count(*) FILTER (WHERE status = 'DEFERRED') AS n_deferred,
  count(*) FILTER (WHERE status = 'DONE') AS n_done,
  count(*) FILTER (WHERE status IS NULL) AS n_unknown,
  min(created_at) FILTER (WHERE status IN ('OPEN', 'DEFERRED')) AS oldest_pending_at
FROM kept GROUP BY docno_i, asset_kind
