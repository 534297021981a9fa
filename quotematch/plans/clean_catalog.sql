-- Every catalog line trimmed and cast, with the first failing rule as reject_reason.
WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(coalesce(name, ''), '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(coalesce(part_number, ''), '^\s+|\s+$', '', 'g') AS part_number,
         regexp_replace(coalesce(category, ''), '^\s+|\s+$', '', 'g') AS category,
         regexp_replace(coalesce(supplier_id, ''), '^\s+|\s+$', '', 'g') AS sid,
         regexp_replace(coalesce(price, ''), '^\s+|\s+$', '', 'g') AS pr,
         CASE WHEN origin IS NULL THEN 'United States'
              ELSE regexp_replace(origin, '^\s+|\s+$', '', 'g') END AS origin
  FROM catalog_rows
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(sid, '[+-]?[0-9]+') THEN TRY_CAST(sid AS BIGINT) END AS supplier_id,
         CASE WHEN regexp_full_match(pr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(pr AS DOUBLE) END AS price0
  FROM c
)
SELECT file_name, line_no, name, part_number, category, supplier_id,
       CASE WHEN isinf(price0) THEN NULL ELSE price0 END AS price, origin,
       CASE WHEN supplier_id IS NULL THEN 'bad supplier_id'
            WHEN price0 IS NULL OR isinf(price0) THEN 'bad price' END AS reject_reason
FROM p
