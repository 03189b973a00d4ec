-- Refills per invoice of a customer with a valid profile (seed 42): present with probability
-- p_refill_invoice when the REFILL pool has products; the count is the first position whose running
-- weight sum reaches u x total; each refill is a uniform pick from the pool (ids by ascending id).
WITH valid AS (
    WITH rows AS (
        SELECT DISTINCT * FROM shopper_profiles
    ), parsed AS (
        SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS d
        FROM rows
    ), blocked AS (
        SELECT shopper_id FROM rows GROUP BY shopper_id HAVING count(*) > 1
        UNION
        SELECT shopper_id FROM parsed
        WHERE d IS NULL OR d > DATE '2025-12-31'
           OR len(p_buy_by_year) = 0 OR len(p_invoice_by_nth) = 0 OR len(p_device_by_nth) = 0
           OR len(refill_count_probs) = 0 OR list_sum(refill_count_probs) <= 0
    )
    SELECT shopper_id, d AS start_date, p_buy_by_year, p_close_day, p_invoice_by_nth, p_device_by_nth,
           refill_count_probs, p_refill_invoice, p_accessory_invoice, p_spare_part_invoice,
           stop_invoices_on_lost_day
    FROM parsed
    WHERE shopper_id NOT IN (SELECT shopper_id FROM blocked)
), pool AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS idx
    FROM product_master WHERE category = 'REFILL'
), sizes AS (
    SELECT count(*) AS refill_n FROM pool
), invoices AS (
    SELECT DISTINCT customer_id, invoice_id FROM invoice_lines
), base AS (
    SELECT i.customer_id, i.invoice_id, v.refill_count_probs AS w, s.refill_n,
           s.refill_n > 0 AND (('0x' || substr(md5(concat_ws('|', '42', 'has_refills', CAST(i.customer_id AS VARCHAR), CAST(i.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) < v.p_refill_invoice AS has_refills,
           (('0x' || substr(md5(concat_ws('|', '42', 'refill_count', CAST(i.customer_id AS VARCHAR), CAST(i.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS uc
    FROM invoices i
    JOIN valid v ON i.customer_id = v.shopper_id
    CROSS JOIN sizes s
), counted AS (
    SELECT *, CASE WHEN has_refills THEN coalesce(nullif(list_position(
                   list_transform(range(1, len(w) + 1), lambda i: list_sum(w[1:i]) >= uc * list_sum(w)), true), 0),
               len(w)) ELSE 0 END AS refill_count
    FROM base
), slots AS (
    SELECT customer_id, invoice_id, refill_n, unnest(generate_series(1, refill_count)) AS k
    FROM counted
    WHERE refill_count > 0
), picked AS (
    SELECT s.customer_id, s.invoice_id, s.k, p.product_id
    FROM slots s
    JOIN pool p ON p.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'refill_pick', CAST(s.customer_id AS VARCHAR), CAST(s.invoice_id AS VARCHAR), CAST(s.k AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * s.refill_n) AS BIGINT)
), arrays AS (
    SELECT customer_id, invoice_id, list(product_id ORDER BY k) AS ids FROM picked GROUP BY customer_id, invoice_id
)
SELECT c.customer_id, c.invoice_id, c.has_refills, CAST(c.refill_count AS INTEGER) AS refill_count,
       coalesce(a.ids, CAST([] AS BIGINT[])) AS refill_product_ids
FROM counted c
LEFT JOIN arrays a ON c.customer_id = a.customer_id AND c.invoice_id = a.invoice_id
