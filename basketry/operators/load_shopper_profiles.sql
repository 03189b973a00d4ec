-- Valid profiles: exact repeats count once; a shopper with two different rows, or with a row
-- breaking a validation rule (end date 2025-12-31), is left out. start_date is parsed to a date.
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
