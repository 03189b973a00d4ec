-- One uniformly drawn menu option per parameter for every shopper (seed 42): option index
-- floor(u x options of the parameter); scalar parameters take the option's single value.
WITH options AS (
    SELECT DISTINCT param, option_idx, option_values FROM profile_menus
), sizes AS (
    SELECT param, count(*) AS n FROM options GROUP BY param
), picked AS (
    SELECT s.shopper_id, s.signup_date AS start_date,
    (SELECT o.option_values FROM options o WHERE o.param = 'p_buy_by_year'
       AND o.option_idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'profile_p_buy_by_year', CAST(s.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)
                                     * (SELECT n FROM sizes WHERE param = 'p_buy_by_year')) AS INTEGER)) AS p_buy_by_year,
    (SELECT o.option_values FROM options o WHERE o.param = 'p_invoice_by_nth'
       AND o.option_idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'profile_p_invoice_by_nth', CAST(s.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)
                                     * (SELECT n FROM sizes WHERE param = 'p_invoice_by_nth')) AS INTEGER)) AS p_invoice_by_nth,
    (SELECT o.option_values FROM options o WHERE o.param = 'p_device_by_nth'
       AND o.option_idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'profile_p_device_by_nth', CAST(s.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)
                                     * (SELECT n FROM sizes WHERE param = 'p_device_by_nth')) AS INTEGER)) AS p_device_by_nth,
    (SELECT o.option_values FROM options o WHERE o.param = 'refill_count_probs'
       AND o.option_idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'profile_refill_count_probs', CAST(s.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)
                                     * (SELECT n FROM sizes WHERE param = 'refill_count_probs')) AS INTEGER)) AS refill_count_probs,
    (SELECT o.option_values FROM options o WHERE o.param = 'p_close_day'
       AND o.option_idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'profile_p_close_day', CAST(s.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)
                                     * (SELECT n FROM sizes WHERE param = 'p_close_day')) AS INTEGER)) AS p_close_day,
    (SELECT o.option_values FROM options o WHERE o.param = 'p_accessory_invoice'
       AND o.option_idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'profile_p_accessory_invoice', CAST(s.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)
                                     * (SELECT n FROM sizes WHERE param = 'p_accessory_invoice')) AS INTEGER)) AS p_accessory_invoice,
    (SELECT o.option_values FROM options o WHERE o.param = 'p_spare_part_invoice'
       AND o.option_idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'profile_p_spare_part_invoice', CAST(s.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)
                                     * (SELECT n FROM sizes WHERE param = 'p_spare_part_invoice')) AS INTEGER)) AS p_spare_part_invoice
    FROM shoppers s
)
SELECT shopper_id, start_date, p_buy_by_year, p_close_day[1] AS p_close_day, p_invoice_by_nth,
       p_device_by_nth, refill_count_probs, 0.95::DOUBLE AS p_refill_invoice,
       p_accessory_invoice[1] AS p_accessory_invoice, p_spare_part_invoice[1] AS p_spare_part_invoice,
       true AS stop_invoices_on_lost_day
FROM picked
