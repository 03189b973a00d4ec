-- At most one accessory and one spare part per invoice of a customer with a valid profile (seed 42),
-- each present with its own probability and picked uniformly from its pool (ids by ascending id).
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
), pools AS (
    SELECT CASE category WHEN 'ACCESSORY' THEN 'accessory' ELSE 'spare_part' END AS pool, product_id,
           row_number() OVER (PARTITION BY category ORDER BY product_id) - 1 AS idx,
           count(*) OVER (PARTITION BY category) AS pool_size
    FROM product_master
    WHERE category IN ('ACCESSORY', 'SPARE_PART')
), invoices AS (
    SELECT DISTINCT customer_id, invoice_id FROM invoice_lines
)
SELECT i.customer_id, i.invoice_id,
       (SELECT p.product_id FROM pools p
         WHERE p.pool = 'accessory' AND p.pool_size > 0
           AND (('0x' || substr(md5(concat_ws('|', '42', 'has_accessory', CAST(i.customer_id AS VARCHAR), CAST(i.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) < v.p_accessory_invoice
           AND p.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'pick_accessory', CAST(i.customer_id AS VARCHAR), CAST(i.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * p.pool_size) AS BIGINT)) AS accessory_id,
       (SELECT p.product_id FROM pools p
         WHERE p.pool = 'spare_part' AND p.pool_size > 0
           AND (('0x' || substr(md5(concat_ws('|', '42', 'has_spare_part', CAST(i.customer_id AS VARCHAR), CAST(i.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) < v.p_spare_part_invoice
           AND p.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'pick_spare_part', CAST(i.customer_id AS VARCHAR), CAST(i.invoice_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * p.pool_size) AS BIGINT)) AS spare_part_id
FROM invoices i
JOIN valid v ON i.customer_id = v.shopper_id
