-- Every shopper id with its profile state, broken rules and invoices; end date 2025-12-31.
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
), ids AS (
    SELECT shopper_id FROM shoppers UNION SELECT shopper_id FROM shopper_profiles UNION SELECT customer_id FROM invoice_lines
)
SELECT i.shopper_id, i.shopper_id IN (SELECT shopper_id FROM shoppers) AS in_master,
       CASE WHEN p.shopper_id IS NULL THEN 'missing' WHEN len(p.rules) > 0 THEN 'rejected' ELSE 'valid' END AS profile,
       coalesce(p.rules, []) AS rules,
       (SELECT count(DISTINCT invoice_id) FROM invoice_lines l WHERE l.customer_id = i.shopper_id) AS invoices
FROM ids i LEFT JOIN profiles p ON p.shopper_id = i.shopper_id
