-- Behaviour parameters that the repaired history up to 2025-12-31 implies.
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
), invoices AS (
    SELECT r.customer_id, s.signup_date, r.invoice_date, r.invoice_id, bool_or(quantity > 0) AS bought,
           count(*) FILTER (quantity > 0 AND category = 'DEVICE') AS devices, count(*) FILTER (quantity > 0 AND category = 'REFILL') AS refills,
           count(*) FILTER (quantity > 0 AND category = 'ACCESSORY') AS accessories,
           count(*) FILTER (quantity > 0 AND category = 'SPARE_PART') AS spares,
           coalesce(sum(quantity) FILTER (category = 'DEVICE'), 0) AS units
    FROM repaired r JOIN shoppers s ON s.shopper_id = r.customer_id JOIN product_master p ON p.product_id = r.product_id
    WHERE r.invoice_date BETWEEN s.signup_date AND DATE '2025-12-31' GROUP BY ALL
), inv AS (
    SELECT * FROM (SELECT *, greatest(coalesce(sum(units) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS owned FROM invoices) WHERE bought
), observed AS (
    SELECT customer_id, signup_date, max(invoice_date) AS last FROM inv GROUP BY ALL
), days AS (
    SELECT o.customer_id, o.signup_date, CAST(unnest(generate_series(o.signup_date, o.last, INTERVAL 1 DAY)) AS DATE) AS d FROM observed o
), counted_days AS (
    SELECT (year(d) * 12 + month(d) - year(signup_date) * 12 - month(signup_date)) // 12 AS y, coalesce(n, 0) AS n
    FROM days LEFT JOIN (SELECT customer_id, invoice_date, count(*) AS n FROM inv GROUP BY ALL) i
      ON i.customer_id = days.customer_id AND i.invoice_date = d
), yearly AS (
    SELECT y, count(*) AS trials, count(*) FILTER (n > 0) AS successes FROM counted_days GROUP BY y
), nth AS (
    SELECT k AS idx, sum(days * successes / trials) AS t, sum(days) FILTER (n > k) AS s
    FROM (SELECT y, n, count(*) AS days FROM counted_days GROUP BY ALL) JOIN yearly USING (y),
         (SELECT unnest(range((SELECT max(n) + 1 FROM counted_days))) AS k)
    WHERE n >= k GROUP BY k
), rows AS (
    SELECT 'p_buy_by_year' AS param, y AS idx, trials, successes FROM yearly
    UNION ALL SELECT 'p_invoice_by_nth', idx, t, coalesce(s, 0) FROM nth
    UNION ALL SELECT 'p_device_by_nth', owned, count(*), count(*) FILTER (devices > 0) FROM inv GROUP BY owned
    UNION ALL SELECT 'refill_count_probs', refills - 1, sum(count(*)) OVER (), count(*) FROM inv WHERE refills > 0 GROUP BY refills
    UNION ALL SELECT 'p_refill_invoice', 0, count(*), count(*) FILTER (refills > 0) FROM inv
    UNION ALL SELECT 'p_accessory_invoice', 0, count(*), count(*) FILTER (accessories > 0) FROM inv
    UNION ALL SELECT 'p_spare_part_invoice', 0, count(*), count(*) FILTER (spares > 0) FROM inv
    UNION ALL SELECT 'p_close_day', 0, (SELECT count(*) FROM days), count(*) FILTER (last < DATE '2025-01-01') FROM observed
)
SELECT param, CAST(idx AS INTEGER) AS idx, CAST(trials AS DOUBLE) AS trials, successes, successes / trials AS value
FROM rows WHERE trials > 0
