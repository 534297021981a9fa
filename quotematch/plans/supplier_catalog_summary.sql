-- Per supplier: offers, distinct part numbers, category mix and price range.
SELECT s.id AS supplier_id, s.name AS supplier_name,
       count(p.id) AS offers,
       count(DISTINCT CASE WHEN p.part_number <> '' THEN p.part_number END) AS part_numbers,
       count(CASE WHEN lower(p.category) = 'software' THEN 1 END) AS software,
       count(CASE WHEN lower(p.category) = 'hardware' THEN 1 END) AS hardware,
       min(p.price) AS min_price, max(p.price) AS max_price
FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.id
GROUP BY s.id, s.name
