-- One store per distinct invoice: a keyed uniform draw (seed 42) turned into an index into the stores by id.
WITH inv AS (
    SELECT DISTINCT customer_id, invoice_id FROM invoice_lines
), drawn AS (
    SELECT customer_id, invoice_id,
           (('0x' || substr(md5(concat_ws('|', '42', 'pick_store', CAST(customer_id AS VARCHAR),
                                          CAST(invoice_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u
    FROM inv
), st AS (
    SELECT store_id, row_number() OVER (ORDER BY store_id) - 1 AS idx FROM stores
)
SELECT d.customer_id, d.invoice_id, d.u, CAST(floor(d.u * (SELECT count(*) FROM stores)) AS INTEGER) AS idx,
       st.store_id
FROM drawn d LEFT JOIN st ON st.idx = CAST(floor(d.u * (SELECT count(*) FROM stores)) AS INTEGER)
