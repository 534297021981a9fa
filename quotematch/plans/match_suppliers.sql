-- Top five hybrid matches per line request, scored pair by pair (reference form of match_suppliers).
WITH req AS (
  SELECT request_id, name, part_number,
         CASE WHEN delivery_region = '' THEN NULL ELSE delivery_region END AS region
  FROM line_requests WHERE name IS NOT NULL
), qv AS (
  SELECT r.*, CAST(v.embedding AS DOUBLE[]) AS qv
  FROM req r JOIN name_vectors v ON v.text = r.name
  WHERE list_dot_product(CAST(v.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) > 0
), pv AS (
  SELECT p.id AS product_id, p.part_number AS ppn, p.origin, p.price, p.supplier_id,
         CAST(p.embedding AS DOUBLE[]) AS pv
  FROM products p WHERE p.embedding IS NOT NULL
    AND list_dot_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) > 0
    AND p.supplier_id IN (SELECT id FROM suppliers)
), tg AS (
  SELECT q.request_id, p.product_id, p.supplier_id, p.origin, p.price,
         list_dot_product(q.qv, p.pv) / (sqrt(list_dot_product(q.qv, q.qv)) * sqrt(list_dot_product(p.pv, p.pv))) AS vector_similarity,
         q.part_number AS qpn,
         list_distinct(flatten(list_transform(regexp_extract_all(lower(q.part_number), '[\p{L}\p{Nd}]+'),
           lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS qg,
         list_distinct(flatten(list_transform(regexp_extract_all(lower(p.ppn), '[\p{L}\p{Nd}]+'),
           lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS pg
  FROM qv q JOIN pv p ON (q.region IS NULL OR p.origin = q.region)
), scored AS (
  SELECT request_id, product_id, supplier_id, origin, price, vector_similarity,
         CASE WHEN qpn IS NULL THEN 0.0
              WHEN pg IS NULL THEN NULL
              WHEN len(qg) = 0 OR len(pg) = 0 THEN 0.0
              ELSE CAST(len(list_intersect(qg, pg)) AS DOUBLE) / len(list_distinct(qg || pg)) END AS pn_score
  FROM tg
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY hybrid_score DESC, product_id) AS rank
  FROM (SELECT *, round(0.7 * vector_similarity + 0.3 * pn_score, 9) AS hybrid_score FROM scored)
  WHERE hybrid_score >= 0.6
)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, r.product_id, s.name AS supplier_name, s.email AS supplier_email,
       r.origin, r.price, r.vector_similarity, r.pn_score, r.hybrid_score
FROM ranked r JOIN suppliers s ON s.id = r.supplier_id
WHERE r.rank <= 5
