-- Products joined to their supplier's name and e-mail.
SELECT p.id, p.name, p.part_number, p.supplier_id, s.name AS supplier_name, s.email AS supplier_email
FROM products p JOIN suppliers s ON s.id = p.supplier_id
