-- Delivered lines with double-written customers undone, dates and stores mended, priced; bad lines left out.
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
