-- Lines, units, returns and list value (quantity x unit price) per month and product category;
-- lines of unknown products form a group with a NULL category.
SELECT CAST(date_trunc('month', l.invoice_date) AS DATE) AS month,
       p.category,
       count(*) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(CASE WHEN l.quantity < 0 THEN 1 ELSE 0 END) AS BIGINT) AS returns,
       coalesce(sum(l.quantity * p.unit_price), 0.0) AS list_value
FROM invoice_lines l
LEFT JOIN product_master p ON l.product_id = p.product_id
GROUP BY 1, 2
