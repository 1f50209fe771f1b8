-- Coverage counted at every serial number where it can change, without running sums.
WITH code AS (SELECT DISTINCT docno_i, asset_kind, type_code FROM effectivity),
rule AS (
  SELECT c.docno_i, c.asset_kind, c.type_code, e.effectivity_id,
         coalesce(e.serial_from::HUGEINT, -1e20::HUGEINT) AS lo, coalesce(e.serial_to::HUGEINT, 1e20::HUGEINT) AS hi
  FROM code c JOIN effectivity e ON e.docno_i = c.docno_i AND e.asset_kind = c.asset_kind
       AND (e.type_code IS NULL OR e.type_code = c.type_code)
  WHERE e.serial_from IS NULL OR e.serial_to IS NULL OR e.serial_from <= e.serial_to
),
place AS (
  SELECT docno_i, asset_kind, type_code, lo AS pos FROM rule
  UNION SELECT docno_i, asset_kind, type_code, hi + 1 FROM rule
),
part AS (
  SELECT p.*, lead(pos) OVER (PARTITION BY docno_i, asset_kind, type_code ORDER BY pos) - 1 AS until,
         (SELECT count(*) FROM rule r WHERE r.docno_i = p.docno_i AND r.asset_kind = p.asset_kind
          AND r.type_code IS NOT DISTINCT FROM p.type_code AND p.pos BETWEEN r.lo AND r.hi) AS n
  FROM place p
),
marked AS (
  SELECT *, CASE WHEN n >= 2 THEN 'overlap' WHEN n = 0 THEN 'gap' ELSE 'none' END AS problem FROM part WHERE until IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY docno_i, asset_kind, type_code ORDER BY pos)
         - row_number() OVER (PARTITION BY docno_i, asset_kind, type_code, problem ORDER BY pos) AS run
  FROM marked
),
found AS (
  SELECT docno_i, asset_kind, type_code, problem, run, min(pos) AS lo, max(until) AS hi
  FROM numbered WHERE problem <> 'none' GROUP BY ALL
)
SELECT docno_i, asset_kind, type_code, problem,
       CASE WHEN lo > -1e20::HUGEINT THEN lo END::BIGINT AS range_from, CASE WHEN hi < 1e20::HUGEINT THEN hi END::BIGINT AS range_to,
       coalesce((SELECT list(DISTINCT r.effectivity_id ORDER BY r.effectivity_id) FROM rule r
        WHERE r.docno_i = f.docno_i AND r.asset_kind = f.asset_kind AND r.type_code IS NOT DISTINCT FROM f.type_code
          AND r.lo <= f.hi AND r.hi >= f.lo), []) AS effectivity_ids
FROM found f
