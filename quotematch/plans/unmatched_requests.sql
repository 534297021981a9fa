-- Requests without a match and the first reason that applies, with their best score.
WITH req AS (
  SELECT request_id, name, part_number,
         CASE WHEN delivery_region = '' THEN NULL ELSE delivery_region END AS region
  FROM line_requests WHERE name IS NOT NULL
), qv AS (
  SELECT r.*, CAST(v.embedding AS DOUBLE[]) AS qv
  FROM req r JOIN name_vectors v ON v.text = r.name
  WHERE list_dot_product(CAST(v.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) > 0
), pv AS (
  SELECT p.id AS product_id, p.part_number AS ppn, p.origin, p.supplier_id, CAST(p.embedding AS DOUBLE[]) AS pv
  FROM products p WHERE p.embedding IS NOT NULL
    AND list_dot_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) > 0
    AND p.supplier_id IN (SELECT id FROM suppliers)
), tg AS (
  SELECT q.request_id, p.product_id, p.supplier_id, q.part_number AS qpn,
         list_dot_product(q.qv, p.pv) / (sqrt(list_dot_product(q.qv, q.qv)) * sqrt(list_dot_product(p.pv, p.pv))) AS vector_similarity,
         list_distinct(flatten(list_transform(regexp_extract_all(lower(q.part_number), '[\p{L}\p{Nd}]+'), lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS qg,
         list_distinct(flatten(list_transform(regexp_extract_all(lower(p.ppn), '[\p{L}\p{Nd}]+'), lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS pg
  FROM qv q JOIN pv p ON (q.region IS NULL OR p.origin = q.region)
), scored AS (
  SELECT request_id, product_id, supplier_id, vector_similarity,
         CASE WHEN qpn IS NULL THEN 0.0 ELSE CASE WHEN qg IS NULL OR pg IS NULL THEN NULL WHEN len(qg) = 0 OR len(pg) = 0 THEN 0.0 ELSE CAST(len(list_intersect(qg, pg)) AS DOUBLE) / len(list_distinct(qg || pg)) END END AS pn_score
  FROM tg
), hybrid AS (
  SELECT *, round(0.7 * vector_similarity + 0.3 * pn_score, 9) AS hybrid_score FROM scored
), best AS (
  SELECT request_id, max(hybrid_score) AS best_score FROM hybrid WHERE hybrid_score IS NOT NULL GROUP BY request_id
), vec AS (
  SELECT DISTINCT text FROM name_vectors
  WHERE list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0
), cand AS (
  SELECT r.request_id, count(p.id) AS candidates
  FROM line_requests r LEFT JOIN products p
    ON p.embedding IS NOT NULL
   AND list_dot_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) > 0
   AND (r.delivery_region IS NULL OR r.delivery_region = '' OR p.origin = r.delivery_region)
  GROUP BY r.request_id
)
SELECT r.request_id,
       CASE WHEN r.name IS NULL OR r.name NOT IN (SELECT text FROM vec) THEN 'no vector'
            WHEN c.candidates = 0 THEN 'no candidates'
            ELSE 'below threshold' END AS reason,
       CASE WHEN r.name IS NOT NULL AND r.name IN (SELECT text FROM vec) AND c.candidates > 0 THEN b.best_score END AS best_score
FROM line_requests r JOIN cand c USING (request_id) LEFT JOIN best b USING (request_id)
WHERE coalesce(b.best_score, 0) < 0.6 OR b.best_score IS NULL
