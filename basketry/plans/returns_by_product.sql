-- Purchases per product and store of the repaired fact, and how many of them came back. A line's store is the
-- smallest on its invoice; a return without a purchase counts where it was made.
WITH repaired AS (
    WITH counted AS (
        SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL
    ), twice AS (
        SELECT customer_id FROM counted GROUP BY customer_id HAVING count(*) > 1 AND bool_and(n % 2 = 0)
    ), kept AS (
        SELECT * EXCLUDE (n), unnest(range(CASE WHEN customer_id IN (SELECT customer_id FROM twice) THEN n // 2 ELSE n END)) AS copy
        FROM counted
    ), mended AS (
        SELECT *, coalesce(store_id, min(store_id) OVER (PARTITION BY invoice_id)) AS store,
               CASE WHEN regexp_full_match(invoice_id, '-?[0-9]+-[0-9]{8}-[0-9]{6,}')
                     AND starts_with(invoice_id, customer_id || '-')
                    THEN CAST(try_strptime(regexp_extract(invoice_id, '-([0-9]{8})-[0-9]+$', 1), '%Y%m%d') AS DATE) END AS d
        FROM kept
    ), repaired AS (
        SELECT m.invoice_id, m.customer_id, m.d AS invoice_date, m.product_id, m.quantity,
               m.quantity * p.unit_price AS revenue, m.store AS store_id
        FROM mended m JOIN product_master p ON p.product_id = m.product_id
        WHERE m.d IS NOT NULL AND m.customer_id IN (SELECT shopper_id FROM shoppers)
          AND (m.store IS NULL OR m.store IN (SELECT store_id FROM stores))
    )
    SELECT * FROM repaired
), matched AS (
    WITH moves AS (
        SELECT customer_id, product_id, invoice_id, invoice_date, quantity < 0 AS is_return,
               row_number() OVER (PARTITION BY customer_id, product_id ORDER BY invoice_date, quantity < 0, invoice_id) AS n
        FROM repaired WHERE quantity <> 0
    ), stock AS (
        SELECT *, sum(CASE WHEN is_return THEN -1 ELSE 1 END) OVER (PARTITION BY customer_id, product_id ORDER BY n)
                  + CAST(is_return AS INTEGER) AS level
        FROM moves
    ), paired AS (
        SELECT *, lag(CASE WHEN NOT is_return THEN invoice_id END) OVER w AS purchase_invoice_id,
               lag(CASE WHEN NOT is_return THEN invoice_date END) OVER w AS purchase_date
        FROM stock WINDOW w AS (PARTITION BY customer_id, product_id, level ORDER BY n)
    )
    SELECT customer_id, product_id, invoice_id AS return_invoice_id, invoice_date AS return_date,
           purchase_invoice_id, purchase_date, invoice_date - purchase_date AS days_kept
    FROM paired WHERE is_return
), places AS (
    SELECT invoice_id, min(store_id) AS store_id FROM repaired GROUP BY invoice_id
), moves AS (
    SELECT product_id, invoice_id, 1 AS purchases, 0 AS returned, NULL AS days_kept, 0 AS unmatched FROM repaired WHERE quantity > 0
    UNION ALL
    SELECT product_id, coalesce(purchase_invoice_id, return_invoice_id), 0, CAST(purchase_invoice_id IS NOT NULL AS INTEGER),
           days_kept, CAST(purchase_invoice_id IS NULL AS INTEGER)
    FROM matched
)
SELECT m.product_id, s.store_id, any_value(p.category) AS category, sum(purchases) AS purchases, sum(returned) AS returned,
       CASE WHEN sum(purchases) > 0 THEN sum(returned) / sum(purchases) END AS return_share, avg(days_kept) AS mean_days_kept,
       sum(unmatched) AS unmatched_returns
FROM moves m JOIN places s ON m.invoice_id = s.invoice_id LEFT JOIN product_master p ON p.product_id = m.product_id
GROUP BY m.product_id, s.store_id
