-- Invoices per basket shape over distinct lines, with each shape's share of all invoices.
WITH lines AS (
    SELECT DISTINCT * FROM invoice_lines
), per_invoice AS (
    SELECT l.invoice_id,
           sum(CASE WHEN p.category = 'DEVICE' THEN 1 ELSE 0 END) AS devices,
           sum(CASE WHEN p.category = 'REFILL' THEN 1 ELSE 0 END) AS refills,
           sum(CASE WHEN p.category = 'ACCESSORY' THEN 1 ELSE 0 END) AS accessories,
           sum(CASE WHEN p.category = 'SPARE_PART' THEN 1 ELSE 0 END) AS spare_parts,
           sum(CASE WHEN p.category IS NULL THEN 1 ELSE 0 END) AS unknown_products
    FROM lines l LEFT JOIN product_master p ON l.product_id = p.product_id
    GROUP BY l.invoice_id
)
SELECT devices, refills, accessories, spare_parts, unknown_products,
       count(*) AS invoices,
       count(*) / (SELECT count(*) FROM per_invoice)::DOUBLE AS share
FROM per_invoice
GROUP BY ALL
