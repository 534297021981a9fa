-- Products each request may be matched against once its delivery region applies.
SELECT r.request_id, count(p.id) AS candidates
FROM line_requests r LEFT JOIN products p
  ON p.embedding IS NOT NULL
 AND list_dot_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) > 0
 AND (r.delivery_region IS NULL OR r.delivery_region = '' OR p.origin = r.delivery_region)
GROUP BY r.request_id
