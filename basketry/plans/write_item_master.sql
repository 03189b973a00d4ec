-- Written and read back, the item master is exactly the product master rows.
SELECT product_id, product_name, brand, category, gramm_g, unit_price FROM product_master
