-- Devices decided by walking each customer's numbered invoices in order (seed 42): with owned
-- devices so far, an invoice buys one when the device pool is non-empty and
-- u < p_device_by_nth[min(owned, size - 1)]. Invoices of customers with a valid profile.
WITH RECURSIVE valid AS (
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
), inv_dates AS (
    SELECT customer_id, invoice_id, min(invoice_date) AS invoice_date
    FROM invoice_lines GROUP BY customer_id, invoice_id
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY invoice_date, TRY_CAST(split_part(invoice_id, '-', -1) AS BIGINT) ASC NULLS LAST, invoice_id) AS seq
    FROM inv_dates
), devices AS (
    SELECT count(*) AS device_n FROM product_master WHERE category = 'DEVICE'
), inv AS (
    SELECT n.customer_id, CAST(n.seq AS INTEGER) AS seq, v.p_device_by_nth AS sched, d.device_n,
           (('0x' || substr(md5(concat_ws('|', '42', 'device', CAST(n.customer_id AS VARCHAR), CAST(CAST(n.seq AS INTEGER) AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS u
    FROM numbered n
    JOIN valid v ON n.customer_id = v.shopper_id
    CROSS JOIN devices d
), walk AS (
    SELECT customer_id, seq, u, 0 AS devices_before, device_n > 0 AND u < sched[1] AS has_device
    FROM inv
    WHERE seq = 1
    UNION ALL
    SELECT i.customer_id, i.seq, i.u, w.devices_before + CAST(w.has_device AS INTEGER),
           i.device_n > 0
           AND i.u < i.sched[least(w.devices_before + CAST(w.has_device AS INTEGER), len(i.sched) - 1) + 1]
    FROM walk w
    JOIN inv i ON i.customer_id = w.customer_id AND i.seq = w.seq + 1
)
SELECT customer_id, seq, u, CAST(devices_before AS INTEGER) AS devices_before, has_device FROM walk
