-- Fact rows from decided baskets of the delivered invoices of customers with a valid profile (seed 42):
-- invoices renumbered per customer by date; a device when the walk over the numbered invoices buys one
-- (uniform over DEVICE products); refills, accessory and spare part drawn per invoice as in draw_refills
-- and draw_addons; one uniform store; lines in the order device, refills, accessory, spare part.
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
), pools AS (
    SELECT CASE category WHEN 'DEVICE' THEN 'device' WHEN 'REFILL' THEN 'refill'
                         WHEN 'ACCESSORY' THEN 'accessory' WHEN 'SPARE_PART' THEN 'spare_part' END AS pool,
           product_id AS id
    FROM product_master
    UNION ALL
    SELECT 'store', store_id FROM stores
), indexed AS (
    SELECT pool, id, row_number() OVER (PARTITION BY pool ORDER BY id) - 1 AS idx FROM pools WHERE pool IS NOT NULL
), sizes AS (
    SELECT count(*) FILTER (WHERE pool = 'device') AS dev_n, count(*) FILTER (WHERE pool = 'refill') AS refill_n,
           count(*) FILTER (WHERE pool = 'accessory') AS accessory_n,
           count(*) FILTER (WHERE pool = 'spare_part') AS spare_part_n, count(*) FILTER (WHERE pool = 'store') AS store_n
    FROM indexed
), baskets AS (
    SELECT n.customer_id, n.invoice_id, n.invoice_date, CAST(n.seq AS INTEGER) AS seq, v.refill_count_probs AS w,
           wk.has_device, z.*,
           z.refill_n > 0 AND (('0x' || substr(md5(concat_ws('|', '42', 'has_refills', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) < v.p_refill_invoice AS has_refills,
           (('0x' || substr(md5(concat_ws('|', '42', 'refill_count', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS u_count,
           CASE WHEN z.accessory_n > 0 AND (('0x' || substr(md5(concat_ws('|', '42', 'has_accessory', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) < v.p_accessory_invoice
                THEN CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'pick_accessory', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * z.accessory_n) AS BIGINT) END AS acc,
           CASE WHEN z.spare_part_n > 0 AND (('0x' || substr(md5(concat_ws('|', '42', 'has_spare_part', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) < v.p_spare_part_invoice
                THEN CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'pick_spare_part', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * z.spare_part_n) AS BIGINT) END AS spare,
           CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'pick_store', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * z.store_n) AS BIGINT) AS store_idx,
           CASE WHEN wk.has_device THEN CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'pick_device', CAST(n.customer_id AS VARCHAR), CAST(n.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * z.dev_n) AS BIGINT) END AS device_idx
    FROM numbered n
    JOIN valid v ON n.customer_id = v.shopper_id
    JOIN walk wk ON wk.customer_id = n.customer_id AND wk.seq = n.seq
    CROSS JOIN sizes z
), counted AS (
    SELECT *, CASE WHEN has_refills THEN coalesce(nullif(list_position(list_transform(range(1, len(w) + 1),
                   lambda i: list_sum(w[1:i]) >= u_count * list_sum(w)), true), 0), len(w)) ELSE 0 END AS refill_count FROM baskets
), lines AS (
    SELECT customer_id, invoice_id, invoice_date, seq, store_idx, 0 AS part, 0 AS k, 'device' AS pool, device_idx AS idx
    FROM counted WHERE device_idx IS NOT NULL
    UNION ALL
    SELECT customer_id, invoice_id, invoice_date, seq, store_idx, 1, k, 'refill',
           CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'refill_pick', CAST(customer_id AS VARCHAR), CAST(invoice_id AS VARCHAR), CAST(k AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * refill_n) AS BIGINT)
    FROM (SELECT *, unnest(generate_series(1, refill_count)) AS k FROM counted WHERE refill_count > 0)
    UNION ALL
    SELECT customer_id, invoice_id, invoice_date, seq, store_idx, 2, 0, 'accessory', acc FROM counted WHERE acc IS NOT NULL
    UNION ALL
    SELECT customer_id, invoice_id, invoice_date, seq, store_idx, 3, 0, 'spare_part', spare FROM counted WHERE spare IS NOT NULL
)
SELECT printf('%d-%s-%06d', l.customer_id, strftime(l.invoice_date, '%Y%m%d'), l.seq) AS invoice_id,
       l.customer_id, l.invoice_date, p.id AS product_id, 1 AS quantity, 0.0::DOUBLE AS revenue, s.id AS store_id,
       CAST(row_number() OVER (PARTITION BY l.customer_id, l.invoice_id ORDER BY l.part, l.k) AS INTEGER) AS line_no
FROM lines l
JOIN indexed p ON p.pool = l.pool AND p.idx = l.idx
JOIN indexed s ON s.pool = 'store' AND s.idx = l.store_idx
