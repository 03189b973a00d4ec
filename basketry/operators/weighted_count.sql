-- A refill count per distinct (shopper, weights) of the profile feed (seed 42): the first 1-based
-- position whose running weight sum reaches u x total, capped at the list size; none for an empty
-- list or a total of 0 or less. The draw is keyed by the shopper and the weights as text.
WITH d AS (
    SELECT DISTINCT shopper_id, refill_count_probs AS w FROM shopper_profiles
), drawn AS (
    SELECT shopper_id, w, (('0x' || substr(md5(concat_ws('|', '42', 'refill_count', CAST(shopper_id AS VARCHAR), CAST(w AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS u FROM d
)
SELECT shopper_id, w AS refill_count_probs, u,
       CASE WHEN len(w) > 0 AND list_sum(w) > 0 THEN CAST(coalesce(nullif(list_position(
                list_transform(range(1, len(w) + 1), lambda i: list_sum(w[1:i]) >= u * list_sum(w)), true), 0),
                len(w)) AS INTEGER) END AS refill_count
FROM drawn
