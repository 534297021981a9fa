-- Outcome counts of loading every catalog line, plus the existing supplier count.
WITH c AS (
  SELECT regexp_replace(coalesce(supplier_id, ''), '^\s+|\s+$', '', 'g') AS sid,
         regexp_replace(coalesce(price, ''), '^\s+|\s+$', '', 'g') AS pr
  FROM catalog_rows
), p AS (
  SELECT CASE WHEN regexp_full_match(sid, '[+-]?[0-9]+') THEN TRY_CAST(sid AS BIGINT) END AS supplier_id,
         CASE WHEN regexp_full_match(pr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(pr AS DOUBLE) END AS price
  FROM c
), o AS (
  SELECT CASE WHEN supplier_id IS NULL THEN 'bad supplier_id'
              WHEN price IS NULL OR isinf(price) THEN 'bad price'
              WHEN supplier_id NOT IN (SELECT id FROM suppliers) THEN 'unknown supplier'
              ELSE 'loaded' END AS outcome
  FROM p
), labels(outcome) AS (
  VALUES ('existing suppliers'), ('loaded'), ('bad supplier_id'), ('bad price'), ('unknown supplier')
)
SELECT l.outcome,
       CASE WHEN l.outcome = 'existing suppliers' THEN (SELECT count(*) FROM suppliers)
            ELSE (SELECT count(*) FROM o WHERE o.outcome = l.outcome) END AS row_count
FROM labels l
