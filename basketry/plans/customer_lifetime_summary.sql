-- Per shopper, with or without sales: purchase span, counts, devices, refills and days since the last purchase.
WITH per AS (
    SELECT l.customer_id,
           min(l.invoice_date) AS first_invoice_date,
           max(l.invoice_date) AS last_invoice_date,
           count(DISTINCT l.invoice_id) AS invoices,
           count(*) AS lines,
           sum(CASE WHEN p.category = 'DEVICE' THEN 1 ELSE 0 END) AS devices,
           sum(CASE WHEN p.category = 'REFILL' THEN 1 ELSE 0 END) AS refills
    FROM invoice_lines l LEFT JOIN product_master p ON l.product_id = p.product_id
    GROUP BY l.customer_id
)
SELECT s.shopper_id, s.signup_date, per.first_invoice_date, per.last_invoice_date,
       coalesce(per.invoices, 0) AS invoices, coalesce(per.lines, 0) AS lines,
       coalesce(per.devices, 0) AS devices, coalesce(per.refills, 0) AS refills,
       date_diff('day', per.last_invoice_date, DATE '2025-12-31') AS days_since_last
FROM shoppers s LEFT JOIN per ON s.shopper_id = per.customer_id
