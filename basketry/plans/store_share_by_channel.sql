-- Invoices, lines and list value (quantity x unit price) per month and store channel, with each
-- channel group's share of the month; NULL or unknown stores form a NULL channel group.
WITH g AS (
    SELECT CAST(date_trunc('month', l.invoice_date) AS DATE) AS month, s.channel,
           count(DISTINCT l.invoice_id) AS invoices, count(*) AS lines,
           coalesce(sum(l.quantity * p.unit_price), 0.0) AS list_value
    FROM invoice_lines l
    LEFT JOIN product_master p ON l.product_id = p.product_id
    LEFT JOIN stores s ON l.store_id = s.store_id
    GROUP BY 1, 2
)
SELECT month, channel, invoices, lines, list_value,
       invoices / sum(invoices) OVER (PARTITION BY month) AS invoice_share,
       CASE WHEN sum(list_value) OVER (PARTITION BY month) <> 0
            THEN list_value / sum(list_value) OVER (PARTITION BY month) END AS value_share
FROM g
