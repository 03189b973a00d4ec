-- A folder written by the sales fact writer reads back as exactly its rows, with no rejects.
SELECT invoice_id, customer_id, invoice_date, product_id, quantity, revenue, store_id FROM invoice_lines
