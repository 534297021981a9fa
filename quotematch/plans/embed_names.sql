-- Every distinct catalog or request name with its stored vector and length.
WITH t AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS text FROM catalog_rows
  UNION SELECT name FROM line_requests
)
SELECT t.text, v.embedding, CAST(len(v.embedding) AS INTEGER) AS dims
FROM t LEFT JOIN name_vectors v ON v.text = t.text
WHERE t.text IS NOT NULL AND t.text <> ''
