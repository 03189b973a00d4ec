-- Days between a shopper's consecutive invoices (numbered by date, then invoice number, then id),
-- counted per tenure year of the later invoice, for shoppers with a valid profile.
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
), inv AS (
    SELECT customer_id, invoice_id, min(invoice_date) AS d
    FROM invoice_lines GROUP BY customer_id, invoice_id
), ordered AS (
    SELECT customer_id, d,
           lag(d) OVER (PARTITION BY customer_id
                        ORDER BY d, TRY_CAST(split_part(invoice_id, '-', -1) AS BIGINT) ASC NULLS LAST, invoice_id) AS prev
    FROM inv
)
SELECT CAST(floor(((year(o.d) * 12 + month(o.d)) - (year(v.start_date) * 12 + month(v.start_date))) / 12)
            AS INTEGER) AS tenure_year,
       CAST(date_diff('day', o.prev, o.d) AS INTEGER) AS gap_days,
       count(*) AS repeats
FROM ordered o
JOIN valid v ON o.customer_id = v.shopper_id
WHERE o.prev IS NOT NULL
GROUP BY 1, 2
