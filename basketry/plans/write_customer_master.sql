-- Written and read back, the customer master is exactly the shopper rows (timestamps in UTC).
SELECT shopper_id, signup_date, first_name, last_name, email, phone, email_opt_in, sms_opt_in, call_opt_in,
       locale, timezone('UTC', updated_at) AS updated_at
FROM shoppers
