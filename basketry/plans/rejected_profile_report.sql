-- Rejected shoppers per broken rule and sign-up month, and their share of all profiles of that month; end date 2025-12-31.
WITH r AS (
    SELECT DISTINCT * FROM shopper_profiles
), broken AS (
    SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS d
    FROM r
), profiles AS (
    SELECT shopper_id, CASE WHEN count(*) > 1 THEN ['conflict'] ELSE list_sort(list_filter(any_value([
               CASE WHEN d IS NULL THEN 'bad_start_date' END,
               CASE WHEN d > DATE '2025-12-31' THEN 'start_after_end' END,
               CASE WHEN len(p_buy_by_year) = 0 THEN 'empty_p_buy_by_year' END,
               CASE WHEN len(p_invoice_by_nth) = 0 THEN 'empty_p_invoice_by_nth' END,
               CASE WHEN len(p_device_by_nth) = 0 THEN 'empty_p_device_by_nth' END,
               CASE WHEN len(refill_count_probs) = 0 THEN 'empty_refill_count_probs' END,
               CASE WHEN len(refill_count_probs) > 0 AND list_sum(refill_count_probs) <= 0 THEN 'refill_weights_not_positive' END
           ]), lambda x: x IS NOT NULL)) END AS rules
    FROM broken GROUP BY shopper_id
), months AS (
    SELECT p.shopper_id, p.rules, date_trunc('month', s.signup_date) AS signup_month
    FROM profiles p LEFT JOIN shoppers s ON p.shopper_id = s.shopper_id
), totals AS (
    SELECT signup_month, count(*) AS profiles FROM months GROUP BY signup_month
), broken_rules AS (
    SELECT unnest(rules) AS rule, signup_month FROM months
)
SELECT rule, CAST(b.signup_month AS DATE) AS signup_month, count(*) AS shoppers, any_value(t.profiles) AS profiles, count(*) / any_value(t.profiles) AS share
FROM broken_rules b JOIN totals t ON b.signup_month IS NOT DISTINCT FROM t.signup_month
GROUP BY rule, b.signup_month
