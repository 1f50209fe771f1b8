-- Where the chain of current replacement records of each superseded document ends.
WITH RECURSIVE last AS (
  SELECT docno_i, replaced_by FROM document_replacement
  QUALIFY row_number() OVER (PARTITION BY docno_i ORDER BY recorded_at DESC, replacement_id DESC) = 1
),
d AS (SELECT docno_i, max(status) AS status FROM maintenance_document GROUP BY docno_i),
walk AS (
  SELECT d.docno_i AS start, last.replaced_by AS at, [d.docno_i] AS passed
  FROM d LEFT JOIN last USING (docno_i) WHERE d.status = 'SUPERSEDED'
  UNION ALL
  SELECT w.start, last.replaced_by, list_append(w.passed, w.at)
  FROM walk w JOIN d ON d.docno_i = w.at AND d.status = 'SUPERSEDED' LEFT JOIN last ON last.docno_i = w.at
  WHERE NOT list_contains(w.passed, w.at)
),
ends AS (
  SELECT w.start AS docno_i, w.at,
         CASE WHEN w.at IS NULL THEN 'unnamed' WHEN d.docno_i IS NULL THEN 'unknown'
              WHEN d.status = 'SUPERSEDED' THEN 'cycle' WHEN d.status = 'CANCELLED' THEN 'cancelled'
              ELSE 'replaced' END AS outcome
  FROM walk w LEFT JOIN d ON d.docno_i = w.at
  WHERE w.at IS NULL OR d.status IS DISTINCT FROM 'SUPERSEDED' OR list_contains(w.passed, w.at)
)
SELECT m.docno_i, last.replaced_by, CASE WHEN e.outcome = 'replaced' THEN e.at END AS final_docno_i, e.outcome
FROM maintenance_document m JOIN ends e USING (docno_i) LEFT JOIN last USING (docno_i)
WHERE m.status = 'SUPERSEDED'
