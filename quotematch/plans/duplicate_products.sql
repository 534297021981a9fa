-- Offers present under two or more product ids.
SELECT supplier_id, name, part_number, list_sort(list(id)) AS ids, count(*) AS copies,
       min(price) AS min_price, max(price) AS max_price
FROM products GROUP BY supplier_id, name, part_number HAVING count(*) >= 2
