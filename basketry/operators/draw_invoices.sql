-- Invoices per active day (seed 42). Days with an invoice have probability q_0 each: drawn day by day if
-- it is above 0.5, else as visits at random moments, by stretches of time in which one is expected. On such a day u is uniform below q_0;
-- q_j = rate x p_invoice_by_nth[min(j, size - 1)] clamped to [0, 1]; n counts the k in 1..50 whose
-- running product q_0 x ... x q_(k-1) exceeds u. Days with n = 0 are left out.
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
), years AS (
    SELECT *, p_invoice_by_nth AS m, start_date + CAST(last_offset AS INTEGER) AS last_day,
           unnest(generate_series(0, ((year(start_date + CAST(last_offset AS INTEGER)) * 12
                                       + month(start_date + CAST(last_offset AS INTEGER)))
                                      - (year(start_date) * 12 + month(start_date))) // 12)) AS y
    FROM cut
    WHERE last_offset >= 0
), spans AS (
    SELECT *, greatest(start_date, CAST(date_trunc('month', start_date) + to_months(CAST(12 * y AS INTEGER)) AS DATE)) AS from_day,
           least(last_day, CAST(date_trunc('month', start_date) + to_months(CAST(12 * y + 12 AS INTEGER)) AS DATE) - 1) AS to_day,
           p_buy_by_year[least(y + 1, len(p_buy_by_year))] AS rate
    FROM years
), rated AS (
    SELECT *, date_diff('day', start_date, from_day) AS begins, date_diff('day', from_day, to_day) + 1 AS n_days,
           least(greatest(rate * m[1], 0.0), 1.0) AS q
    FROM spans
), daily AS (
    SELECT *, unnest(generate_series(0, n_days - 1)) AS t FROM rated WHERE q > 0.5
), stretches AS (
    SELECT *, -ln(1 - q) AS pace, unnest(generate_series(0, CAST(ceil(n_days * -ln(1 - q)) AS BIGINT) - 1)) AS c
    FROM rated WHERE q > 0 AND q <= 0.5
), visits AS (
    SELECT *, unnest(generate_series(1, len(list_filter(
               list_transform(range(0, 18), lambda k: list_sum(list_transform(range(0, k + 1), lambda i: exp(-1.0::DOUBLE) / factorial(CAST(i AS INTEGER))))),
               lambda p: p <= (('0x' || substr(md5(concat_ws('|', '42', 'visits', CAST(shopper_id AS VARCHAR), CAST(y AS VARCHAR), CAST(c AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE))))) AS i
    FROM stretches
), buying AS (
    SELECT shopper_id, t + begins AS t FROM daily WHERE (('0x' || substr(md5(concat_ws('|', '42', 'buys', CAST(shopper_id AS VARCHAR), CAST(t + begins AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) < q
    UNION
    SELECT shopper_id, CAST(floor((c + (('0x' || substr(md5(concat_ws('|', '42', 'visit', CAST(shopper_id AS VARCHAR), CAST(y AS VARCHAR), CAST(c AS VARCHAR), CAST(i AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)) / pace) AS BIGINT) + begins
    FROM visits
    WHERE floor((c + (('0x' || substr(md5(concat_ws('|', '42', 'visit', CAST(shopper_id AS VARCHAR), CAST(y AS VARCHAR), CAST(c AS VARCHAR), CAST(i AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)) / pace) < n_days
), drawn_days AS (
    SELECT shopper_id, m, start_date + CAST(t AS INTEGER) AS day, rate,
           (('0x' || substr(md5(concat_ws('|', '42', 'invoices', CAST(shopper_id AS VARCHAR), CAST(t AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * q AS u
    FROM buying JOIN rated USING (shopper_id)
    WHERE t >= begins AND t < begins + n_days
), counted AS (
    SELECT shopper_id, day, u,
           len(list_filter(
               list_transform(range(1, 51), lambda k: list_product(
                   list_transform(range(0, k), lambda j: least(greatest(rate * m[least(j, len(m) - 1) + 1], 0.0), 1.0)))),
               lambda pr: pr > u)) AS n
    FROM drawn_days
)
SELECT shopper_id, day, u, CAST(n AS INTEGER) AS n_invoices FROM counted WHERE n > 0
