-- Documents whose reference ends in another revision than the revision column.
WITH d AS (
  SELECT docno_i, doc_ref, revision,
         regexp_extract(doc_ref, '[Rr]([0-9]+)[\s\x0B\x{85}\p{Z}]*$', 1) AS ref_revision
  FROM maintenance_document
)
SELECT docno_i, doc_ref, ref_revision, revision FROM d
WHERE ref_revision <> '' AND CAST(ref_revision AS HUGEINT) IS DISTINCT FROM revision
