-- Shoppers per month and change of state, from sign-up to December 2025.
WITH months AS (
    SELECT shopper_id, CAST(unnest(generate_series(date_trunc('month', signup_date), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
    FROM shoppers WHERE signup_date IS NOT NULL
), bought AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM invoice_lines WHERE quantity > 0
), marked AS (
    SELECT s.shopper_id, s.m, year(s.m) * 12 + month(s.m) AS i, CASE WHEN b.m IS NOT NULL THEN i END AS hit
    FROM months s LEFT JOIN bought b ON b.customer_id = s.shopper_id AND b.m = s.m
), seen AS (
    SELECT *, max(hit) OVER (PARTITION BY shopper_id ORDER BY i) AS latest,
           max(hit) OVER (PARTITION BY shopper_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM marked
), states AS (
    SELECT *, CASE WHEN latest IS NULL THEN 'prospect' WHEN hit IS NOT NULL AND before IS NULL THEN 'new'
                   WHEN hit IS NOT NULL AND before < i - 6 THEN 'returned' WHEN latest >= i - 5 THEN 'active' ELSE 'dormant' END AS state
    FROM seen
), moves AS (
    SELECT m, coalesce(lag(state) OVER (PARTITION BY shopper_id ORDER BY i), 'none') AS from_state, state FROM states
)
SELECT m AS month, from_state, state AS to_state, count(*) AS shoppers FROM moves GROUP BY ALL
