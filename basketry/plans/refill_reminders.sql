-- Shoppers whose next refill falls due in January 2026: last refill day plus the median of the days between refill days.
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
), bought AS (
    SELECT r.* FROM repaired r JOIN product_master p ON r.product_id = p.product_id
    WHERE p.category = 'REFILL' AND r.quantity > 0 AND r.invoice_date < DATE '2026-01-01'
), gaps AS (
    SELECT customer_id, invoice_date, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS gap
    FROM (SELECT DISTINCT customer_id, invoice_date FROM bought)
), rhythm AS (
    SELECT customer_id, max(invoice_date) AS last_refill_date, median(gap) AS usual_days FROM gaps GROUP BY customer_id HAVING count(*) > 1
), favourite AS (
    SELECT customer_id, product_id, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) AS k
    FROM bought GROUP BY customer_id, product_id
), people AS (
    SELECT shopper_id, list_filter([
               CASE WHEN email_opt_in = 1 AND regexp_full_match(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[^@]+@[^@]*[.][^@]*') THEN 'email' END,
               CASE WHEN sms_opt_in = 1 AND trim(phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '' THEN 'sms' END,
               CASE WHEN call_opt_in = 1 AND trim(phone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '' THEN 'call' END], lambda c: c IS NOT NULL) AS channels
    FROM shoppers
)
SELECT shopper_id, last_refill_date, usual_days, last_refill_date + CAST(ceil(usual_days) AS INTEGER) AS due_date, f.product_id, channels
FROM rhythm r JOIN people s ON r.customer_id = s.shopper_id JOIN favourite f ON f.customer_id = r.customer_id AND f.k = 1
WHERE len(channels) > 0 AND last_refill_date + CAST(ceil(usual_days) AS INTEGER) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
