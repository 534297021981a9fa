-- Part numbers attached to two or more distinct names.
SELECT part_number, list_sort(list(DISTINCT name)) AS names, count(*) AS products
FROM products WHERE part_number IS NOT NULL AND part_number <> ''
GROUP BY part_number HAVING count(DISTINCT name) >= 2
