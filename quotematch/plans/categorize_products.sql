-- Categories with NULLs filled from the part-number prefix.
SELECT id,
       coalesce(category,
         CASE WHEN part_number IS NULL THEN NULL
              WHEN starts_with(part_number, 'SW') THEN 'software'
              WHEN starts_with(part_number, 'RS') OR starts_with(part_number, 'U-')
                OR starts_with(part_number, 'S-') OR starts_with(part_number, 'CNS') THEN 'hardware' END) AS category,
       category IS NULL AND part_number IS NOT NULL AND (starts_with(part_number, 'SW') OR starts_with(part_number, 'RS')
         OR starts_with(part_number, 'U-') OR starts_with(part_number, 'S-') OR starts_with(part_number, 'CNS')) AS filled
FROM products
