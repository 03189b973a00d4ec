-- Every (shopper, rule) broken by a row of the profile feed; end date 2025-12-31.
WITH r AS (
    SELECT shopper_id, p_buy_by_year, p_invoice_by_nth, p_device_by_nth, refill_count_probs,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS d
    FROM shopper_profiles
)
SELECT DISTINCT shopper_id, rule FROM (
    SELECT shopper_id, 'bad_start_date' AS rule FROM r WHERE d IS NULL
    UNION ALL SELECT shopper_id, 'start_after_end' FROM r WHERE d > DATE '2025-12-31'
    UNION ALL SELECT shopper_id, 'empty_p_buy_by_year' FROM r WHERE len(p_buy_by_year) = 0
    UNION ALL SELECT shopper_id, 'empty_p_invoice_by_nth' FROM r WHERE len(p_invoice_by_nth) = 0
    UNION ALL SELECT shopper_id, 'empty_p_device_by_nth' FROM r WHERE len(p_device_by_nth) = 0
    UNION ALL SELECT shopper_id, 'empty_refill_count_probs' FROM r WHERE len(refill_count_probs) = 0
    UNION ALL SELECT shopper_id, 'refill_weights_not_positive' FROM r
        WHERE len(refill_count_probs) > 0 AND list_sum(refill_count_probs) <= 0
)
