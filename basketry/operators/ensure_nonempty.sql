-- Stand-in baskets: an invoice's lines with a known product, the refill pool counted as empty.
-- An empty basket takes one line from the first non-empty pool of device, accessory, spare_part;
-- with none it is dropped.
WITH cats AS (
    SELECT product_id,
           CASE category WHEN 'DEVICE' THEN 'device' WHEN 'REFILL' THEN 'refill'
                         WHEN 'ACCESSORY' THEN 'accessory' WHEN 'SPARE_PART' THEN 'spare_part' END AS pool
    FROM product_master
), invoices AS (
    SELECT DISTINCT customer_id, invoice_id FROM invoice_lines
), kept AS (
    SELECT l.customer_id, l.invoice_id, count(*) AS n
    FROM invoice_lines l
    JOIN cats c ON l.product_id = c.product_id
    WHERE c.pool IS DISTINCT FROM 'refill'
    GROUP BY l.customer_id, l.invoice_id
), fallback AS (
    SELECT (SELECT o.pool
            FROM (VALUES ('device', 1), ('accessory', 2), ('spare_part', 3)) o(pool, ord)
            WHERE o.pool IN (SELECT pool FROM cats)
            ORDER BY o.ord
            LIMIT 1) AS pool
)
SELECT i.customer_id, i.invoice_id,
       CASE WHEN coalesce(k.n, 0) = 0 THEN f.pool END AS fallback_pool,
       CAST(CASE WHEN coalesce(k.n, 0) = 0 THEN 1 ELSE k.n END AS INTEGER) AS line_count
FROM invoices i
LEFT JOIN kept k ON i.customer_id = k.customer_id AND i.invoice_id = k.invoice_id
CROSS JOIN fallback f
WHERE coalesce(k.n, 0) > 0 OR f.pool IS NOT NULL
