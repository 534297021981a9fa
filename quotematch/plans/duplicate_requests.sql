-- Later copies of line requests with identical content, and their original.
WITH r AS (
  SELECT request_id,
         first_value(request_id) OVER (PARTITION BY buyer, name, part_number, quantity, delivery_region
                                       ORDER BY submitted_at, request_id) AS original_id
  FROM line_requests
)
SELECT request_id, original_id FROM r WHERE request_id <> original_id
