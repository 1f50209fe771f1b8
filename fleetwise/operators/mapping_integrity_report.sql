-- Stored links whose event, rule, asset or applicability fails, first reason.
WITH m AS (
  SELECT asset_kind, asset_id, docno_i, effectivity_id, count(*) AS n_rows
  FROM event_effectivity_mapping GROUP BY ALL
),
assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
),
judged AS (
  SELECT m.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM maintenance_event e WHERE e.event_type = 'DO' AND e.asset_kind = m.asset_kind
                       AND e.asset_id = m.asset_id AND e.docno_i = m.docno_i) THEN 'no_event'
      WHEN NOT EXISTS (SELECT 1 FROM effectivity f WHERE f.effectivity_id = m.effectivity_id
                       AND f.docno_i = m.docno_i AND f.asset_kind = m.asset_kind) THEN 'no_rule'
      WHEN NOT EXISTS (SELECT 1 FROM assets a WHERE a.asset_kind = m.asset_kind AND a.asset_id = m.asset_id) THEN 'unknown_asset'
      WHEN NOT EXISTS (
        SELECT 1 FROM assets a JOIN effectivity f ON f.effectivity_id = m.effectivity_id
        WHERE a.asset_kind = m.asset_kind AND a.asset_id = m.asset_id
          AND (f.type_code IS NULL OR f.type_code = a.type_code)
          AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
          AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)) THEN 'not_applicable'
    END AS reason
  FROM m
)
SELECT asset_kind, asset_id, docno_i, effectivity_id, reason, n_rows FROM judged WHERE reason IS NOT NULL
