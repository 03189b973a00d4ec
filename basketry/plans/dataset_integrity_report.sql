-- Violations per rule over the invoice line rows (repeats count), zero counts included.
-- End date 2025-12-31. An invoice's number is the text after the last '-' of its id.
WITH inv AS (
    SELECT customer_id, invoice_id, min(invoice_date) AS d,
           TRY_CAST(regexp_extract(invoice_id, '[^-]*$') AS BIGINT) AS n
    FROM invoice_lines
    GROUP BY customer_id, invoice_id
), ranked AS (
    SELECT customer_id, n, d,
           row_number() OVER (PARTITION BY customer_id ORDER BY n NULLS LAST, invoice_id) AS rk,
           lag(d) OVER (PARTITION BY customer_id ORDER BY n NULLS LAST, invoice_id) AS prev_d
    FROM inv
), gap_customers AS (
    SELECT customer_id FROM ranked
    GROUP BY customer_id
    HAVING max(CASE WHEN n IS NULL OR n <> rk OR d < prev_d THEN 1 ELSE 0 END) = 1
), mixed_invoices AS (
    SELECT invoice_id FROM invoice_lines
    GROUP BY invoice_id
    HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT invoice_date) > 1
        OR count(DISTINCT coalesce(store_id, -1)) > 1
), flagged AS (
    SELECT
        s.shopper_id IS NULL AS unknown_customer,
        p.product_id IS NULL AS unknown_product,
        st.store_id IS NULL AS unknown_store,
        coalesce(l.invoice_date < s.signup_date, false) AS before_signup,
        l.invoice_date > DATE '2025-12-31' AS after_end,
        l.quantity <> 1 AS bad_quantity,
        l.revenue IS NULL OR l.revenue <> 0.0 AS bad_revenue,
        NOT coalesce(
            starts_with(l.invoice_id, CAST(l.customer_id AS VARCHAR) || '-' || strftime(l.invoice_date, '%Y%m%d') || '-')
            AND regexp_full_match(
                substr(l.invoice_id, length(CAST(l.customer_id AS VARCHAR) || '-' || strftime(l.invoice_date, '%Y%m%d') || '-') + 1),
                '[0-9]{6,}'),
            false) AS id_mismatch,
        m.invoice_id IS NOT NULL AS mixed_invoice,
        g.customer_id IS NOT NULL AS seq_gap
    FROM invoice_lines l
    LEFT JOIN shoppers s ON l.customer_id = s.shopper_id
    LEFT JOIN product_master p ON l.product_id = p.product_id
    LEFT JOIN stores st ON l.store_id = st.store_id
    LEFT JOIN mixed_invoices m ON l.invoice_id = m.invoice_id
    LEFT JOIN gap_customers g ON l.customer_id = g.customer_id
), totals AS (
    SELECT count(*) AS checked,
           sum(CAST(unknown_customer AS BIGINT)) AS unknown_customer,
           sum(CAST(unknown_product AS BIGINT)) AS unknown_product,
           sum(CAST(unknown_store AS BIGINT)) AS unknown_store,
           sum(CAST(before_signup AS BIGINT)) AS before_signup,
           sum(CAST(after_end AS BIGINT)) AS after_end,
           sum(CAST(bad_quantity AS BIGINT)) AS bad_quantity,
           sum(CAST(bad_revenue AS BIGINT)) AS bad_revenue,
           sum(CAST(id_mismatch AS BIGINT)) AS id_mismatch,
           sum(CAST(mixed_invoice AS BIGINT)) AS mixed_invoice,
           sum(CAST(seq_gap AS BIGINT)) AS seq_gap
    FROM flagged
), repeats AS (
    SELECT coalesce(sum(c - 1), 0) AS repeated_rows
    FROM (SELECT count(*) AS c FROM invoice_lines GROUP BY invoice_id, customer_id, invoice_date, product_id, quantity, revenue, store_id, loaded_at)
)
SELECT rule, CAST(coalesce(violations, 0) AS BIGINT) AS violations, CAST(checked AS BIGINT) AS checked
FROM (
    SELECT 'unknown_customer' AS rule, unknown_customer AS violations, checked FROM totals
    UNION ALL SELECT 'unknown_product', unknown_product, checked FROM totals
    UNION ALL SELECT 'unknown_store', unknown_store, checked FROM totals
    UNION ALL SELECT 'before_signup', before_signup, checked FROM totals
    UNION ALL SELECT 'after_end', after_end, checked FROM totals
    UNION ALL SELECT 'bad_quantity', bad_quantity, checked FROM totals
    UNION ALL SELECT 'bad_revenue', bad_revenue, checked FROM totals
    UNION ALL SELECT 'id_mismatch', id_mismatch, checked FROM totals
    UNION ALL SELECT 'mixed_invoice', mixed_invoice, checked FROM totals
    UNION ALL SELECT 'seq_gap', seq_gap, checked FROM totals
    UNION ALL SELECT 'repeated_rows', repeated_rows, checked FROM repeats, totals
)
