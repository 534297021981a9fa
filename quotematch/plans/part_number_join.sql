-- Request and product part numbers with trigram similarity at least 0.5.
WITH r AS (
  SELECT request_id, list_distinct(flatten(list_transform(regexp_extract_all(lower(part_number), '[\p{L}\p{Nd}]+'), lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS g FROM line_requests WHERE part_number IS NOT NULL
), p AS (
  SELECT id AS product_id, list_distinct(flatten(list_transform(regexp_extract_all(lower(part_number), '[\p{L}\p{Nd}]+'), lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS g FROM products WHERE part_number IS NOT NULL
), s AS (
  SELECT r.request_id, p.product_id, CASE WHEN r.g IS NULL OR p.g IS NULL THEN NULL WHEN len(r.g) = 0 OR len(p.g) = 0 THEN 0.0 ELSE CAST(len(list_intersect(r.g, p.g)) AS DOUBLE) / len(list_distinct(r.g || p.g)) END AS pn_score FROM r, p
)
SELECT request_id, product_id, pn_score FROM s WHERE pn_score >= 0.5
