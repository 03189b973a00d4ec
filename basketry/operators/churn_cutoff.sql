-- Loss day of each valid profile (end 2025-12-31, seed 42): L = floor(ln(1 - u) / ln(1 - p)) for
-- 0 < p < 1, 0 for p >= 1, none for p <= 0; the last active day is start + min(span, L - 1), or
-- min(span, L) when sales on the loss day are allowed, and none when that offset is -1.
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
), drawn AS (
    SELECT shopper_id, start_date, p_buy_by_year, p_invoice_by_nth, p_close_day AS p,
           stop_invoices_on_lost_day AS stop, date_diff('day', start_date, DATE '2025-12-31') AS span,
           (('0x' || substr(md5(concat_ws('|', '42', 'loss', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS u
    FROM valid
), lost AS (
    SELECT *, CASE WHEN p >= 1 THEN 0
                   WHEN p <= 0 THEN NULL
                   ELSE CAST(least(floor(ln(1 - u) / ln(1 - p)), 9223372036854774784.0) AS BIGINT) END AS loss_offset
    FROM drawn
), cut AS (
    SELECT *, CASE WHEN loss_offset IS NULL THEN span
                   ELSE least(span, CASE WHEN stop THEN loss_offset - 1 ELSE loss_offset END) END AS last_offset
    FROM lost
)
SELECT shopper_id, u, loss_offset,
       CASE WHEN last_offset >= 0 THEN start_date + CAST(last_offset AS INTEGER) END AS last_active_date
FROM cut
