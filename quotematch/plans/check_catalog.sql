-- Clean catalog lines whose supplier_id is not in suppliers.
WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(coalesce(supplier_id, ''), '^\s+|\s+$', '', 'g') AS sid,
         regexp_replace(coalesce(price, ''), '^\s+|\s+$', '', 'g') AS pr
  FROM catalog_rows
), p AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(sid, '[+-]?[0-9]+') THEN TRY_CAST(sid AS BIGINT) END AS supplier_id,
         CASE WHEN regexp_full_match(pr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(pr AS DOUBLE) END AS price
  FROM c
)
SELECT file_name, line_no, supplier_id FROM p
WHERE supplier_id IS NOT NULL AND price IS NOT NULL AND NOT isinf(price)
  AND supplier_id NOT IN (SELECT id FROM suppliers)
