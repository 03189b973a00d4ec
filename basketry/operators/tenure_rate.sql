-- Tenure year (calendar months from the start month, floor-divided by 12) and that year's daily
-- buy probability for each distinct (customer, invoice date) of a shopper with a valid profile.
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
), pairs AS (
    SELECT DISTINCT customer_id, invoice_date FROM invoice_lines
), t AS (
    SELECT p.customer_id, p.invoice_date, v.p_buy_by_year,
           CAST(floor(((year(p.invoice_date) * 12 + month(p.invoice_date))
                       - (year(v.start_date) * 12 + month(v.start_date))) / 12) AS INTEGER) AS tenure_year
    FROM pairs p
    JOIN valid v ON p.customer_id = v.shopper_id
)
SELECT customer_id, invoice_date, tenure_year,
       p_buy_by_year[least(greatest(tenure_year, 0) + 1, len(p_buy_by_year))] AS rate
FROM t
