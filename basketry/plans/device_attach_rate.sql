-- Device invoices per tenure year and how many also hold refills or add-ons.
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
), sold AS (
    SELECT min(l.customer_id) AS customer_id, min(l.invoice_date) AS d, bool_or(p.category = 'DEVICE') AS device,
           coalesce(bool_or(p.category = 'REFILL'), false) AS refill, coalesce(bool_or(p.category = 'ACCESSORY'), false) AS accessory,
           coalesce(bool_or(p.category = 'SPARE_PART'), false) AS spare
    FROM invoice_lines l LEFT JOIN product_master p ON p.product_id = l.product_id
    WHERE l.quantity > 0 GROUP BY l.invoice_id
)
SELECT CAST(floor((year(d) * 12 + month(d) - year(start_date) * 12 - month(start_date)) / 12) AS INTEGER) AS tenure_year,
       count(*) AS device_invoices, count(*) FILTER (refill) AS with_refill, count(*) FILTER (accessory) AS with_accessory,
       count(*) FILTER (spare) AS with_spare_part, count(*) FILTER (refill OR accessory OR spare) AS attached,
       count(*) FILTER (refill OR accessory OR spare) / count(*) AS attach_rate
FROM sold JOIN valid ON shopper_id = customer_id WHERE device GROUP BY 1
