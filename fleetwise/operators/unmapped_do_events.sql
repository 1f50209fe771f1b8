-- DO events that no rule links to, with the first reason.
WITH ev AS (SELECT DISTINCT asset_kind, asset_id, docno_i FROM maintenance_event WHERE event_type = 'DO'),
assets AS (
  SELECT 'AC' AS asset_kind, aircraftno_i AS asset_id, type_code, serial_no FROM aircraft
  UNION ALL SELECT 'ROTABLE', psn, type_code, serial_no FROM component
),
judged AS (
  SELECT ev.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM assets a WHERE a.asset_kind = ev.asset_kind AND a.asset_id = ev.asset_id) THEN 'unknown_asset'
      WHEN NOT EXISTS (SELECT 1 FROM effectivity f WHERE f.docno_i = ev.docno_i AND f.asset_kind = ev.asset_kind) THEN 'no_rule'
      WHEN NOT EXISTS (
        SELECT 1 FROM assets a JOIN effectivity f ON f.docno_i = ev.docno_i AND f.asset_kind = ev.asset_kind
        WHERE a.asset_kind = ev.asset_kind AND a.asset_id = ev.asset_id
          AND (f.type_code IS NULL OR f.type_code = a.type_code)
          AND (f.serial_from IS NULL OR f.serial_from <= a.serial_no)
          AND (f.serial_to IS NULL OR f.serial_to >= a.serial_no)) THEN 'no_applicable_rule'
    END AS reason
  FROM ev
)
SELECT * FROM judged WHERE reason IS NOT NULL
