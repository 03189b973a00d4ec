-- Lines by UTC arrival month and lateness band (days from invoice date to arrival).
WITH t AS (
    SELECT invoice_date,
           DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000.0) AS INTEGER) AS arrived
    FROM invoice_lines
), d AS (
    SELECT arrived, date_diff('day', invoice_date, arrived) AS delay FROM t
)
SELECT CAST(date_trunc('month', arrived) AS DATE) AS arrival_month,
       CASE WHEN delay < 0 THEN 'early' WHEN delay <= 2 THEN 'on_time'
            WHEN delay <= 30 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS lines,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d
GROUP BY 1, 2
