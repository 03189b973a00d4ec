-- One header per invoice_id with line counts per category and a consistency flag.
SELECT l.invoice_id,
       min(l.customer_id) AS customer_id,
       min(l.invoice_date) AS invoice_date,
       min(l.store_id) AS store_id,
       count(*) AS lines,
       sum(CASE WHEN p.category = 'DEVICE' THEN 1 ELSE 0 END) AS devices,
       sum(CASE WHEN p.category = 'REFILL' THEN 1 ELSE 0 END) AS refills,
       sum(CASE WHEN p.category = 'ACCESSORY' THEN 1 ELSE 0 END) AS accessories,
       sum(CASE WHEN p.category = 'SPARE_PART' THEN 1 ELSE 0 END) AS spare_parts,
       sum(CASE WHEN p.category IS NULL THEN 1 ELSE 0 END) AS unknown_products,
       coalesce(min(l.customer_id) = max(l.customer_id)
                AND min(l.invoice_date) = max(l.invoice_date)
                AND min(l.store_id) = max(l.store_id)
                AND count(l.store_id) = count(*), false) AS consistent
FROM invoice_lines l
LEFT JOIN product_master p ON l.product_id = p.product_id
GROUP BY l.invoice_id
