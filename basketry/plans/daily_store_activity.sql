-- Per day and store: invoices, lines, buyers, list value and return lines, with the store channel.
WITH agg AS (
    SELECT l.invoice_date, l.store_id,
           count(DISTINCT l.invoice_id) AS invoices,
           count(*) AS lines,
           count(DISTINCT l.customer_id) AS buyers,
           coalesce(sum(l.quantity * p.unit_price), 0.0) AS list_value,
           sum(CASE WHEN l.quantity < 0 THEN 1 ELSE 0 END) AS returns
    FROM invoice_lines l LEFT JOIN product_master p ON l.product_id = p.product_id
    GROUP BY l.invoice_date, l.store_id
)
SELECT a.invoice_date, a.store_id, s.channel, a.invoices, a.lines, a.buyers, a.list_value, a.returns
FROM agg a LEFT JOIN stores s ON a.store_id = s.store_id
