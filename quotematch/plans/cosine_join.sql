-- Request names against product embeddings with cosine at least 0.9.
WITH qv AS (
  SELECT r.request_id, CAST(v.embedding AS DOUBLE[]) AS qv
  FROM line_requests r JOIN name_vectors v ON v.text = r.name
  WHERE list_dot_product(CAST(v.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) > 0
), pv AS (
  SELECT id AS product_id, CAST(embedding AS DOUBLE[]) AS pv FROM products
  WHERE embedding IS NOT NULL AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0
), c AS (
  SELECT q.request_id, p.product_id,
         list_dot_product(q.qv, p.pv) / (sqrt(list_dot_product(q.qv, q.qv)) * sqrt(list_dot_product(p.pv, p.pv))) AS cosine
  FROM qv q, pv p
)
SELECT request_id, product_id, cosine FROM c WHERE cosine >= 0.9
