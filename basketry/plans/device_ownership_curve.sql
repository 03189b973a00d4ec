-- Shoppers by devices owned at the end of each tenure year, from year 0 to the year of 2025-12-31,
-- for shoppers with a valid profile. Device lines before the start count in year 0.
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
), ty AS (
    SELECT shopper_id,
           CAST(floor(((year(DATE '2025-12-31') * 12 + month(DATE '2025-12-31'))
                       - (year(start_date) * 12 + month(start_date))) / 12) AS INTEGER) AS last_year
    FROM valid
), grid AS (
    SELECT shopper_id, y AS tenure_year
    FROM ty, range(0, 1000) r(y)
    WHERE y <= last_year
), bought AS (
    SELECT v.shopper_id, l.quantity,
           greatest(CAST(floor(((year(l.invoice_date) * 12 + month(l.invoice_date))
                                - (year(v.start_date) * 12 + month(v.start_date))) / 12) AS INTEGER), 0) AS y
    FROM invoice_lines l
    JOIN product_master p ON l.product_id = p.product_id AND p.category = 'DEVICE'
    JOIN valid v ON l.customer_id = v.shopper_id
), owned AS (
    SELECT g.shopper_id, g.tenure_year,
           CAST(greatest(coalesce((SELECT sum(b.quantity) FROM bought b
                                   WHERE b.shopper_id = g.shopper_id AND b.y <= g.tenure_year), 0), 0) AS INTEGER) AS devices_owned
    FROM grid g
), counts AS (
    SELECT tenure_year, devices_owned, count(*) AS shoppers FROM owned GROUP BY 1, 2
)
SELECT tenure_year, devices_owned, shoppers,
       shoppers / sum(shoppers) OVER (PARTITION BY tenure_year) AS share
FROM counts
