-- Pairs of products on one invoice, with support and lift.
WITH items AS (
    SELECT DISTINCT invoice_id, product_id FROM invoice_lines
    WHERE quantity > 0 AND product_id IN (SELECT product_id FROM product_master)
), singles AS (
    SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY ALL
), whole AS (SELECT count(DISTINCT invoice_id) AS total FROM items)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b, baskets / total AS support,
       baskets * CAST(total AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b, whole
