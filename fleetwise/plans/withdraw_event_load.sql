-- Unfinished DO events that batch_loader created in 2024, and the links only they had.
WITH gone AS (
  SELECT event_id, asset_kind, asset_id, docno_i FROM maintenance_event
  WHERE event_type = 'DO' AND created_by = 'batch_loader' AND status IS DISTINCT FROM 'DONE'
    AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
kept AS (SELECT * FROM maintenance_event WHERE event_type = 'DO' AND event_id NOT IN (SELECT event_id FROM gone))
SELECT 'maintenance_event' AS target, *, NULL::BIGINT AS effectivity_id FROM gone
UNION ALL
SELECT DISTINCT 'event_effectivity_mapping', NULL::BIGINT, m.asset_kind, m.asset_id, m.docno_i, m.effectivity_id
FROM event_effectivity_mapping m
WHERE (m.asset_kind, m.asset_id, m.docno_i) IN (SELECT (asset_kind, asset_id, docno_i) FROM gone)
  AND (m.asset_kind, m.asset_id, m.docno_i) NOT IN (SELECT (asset_kind, asset_id, docno_i) FROM kept)
