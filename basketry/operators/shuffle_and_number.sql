-- Catalog rows numbered 1..N in the order of a keyed draw (seed 42), ties by the draw key.
-- A row's draw key is its values (NULL marked) plus its number among equal rows, so repeated
-- rows get their own draws.
WITH marked AS (
    SELECT *, concat_ws('␟', coalesce(CAST(product_name AS VARCHAR), '∅'), coalesce(CAST(brand AS VARCHAR), '∅'), coalesce(CAST(category AS VARCHAR), '∅'), coalesce(CAST(gramm_g AS VARCHAR), '∅'), coalesce(CAST(is_bulk AS VARCHAR), '∅'), coalesce(CAST(scent AS VARCHAR), '∅'), coalesce(CAST(template AS VARCHAR), '∅'), coalesce(CAST(suffix AS VARCHAR), '∅')) AS _values
    FROM catalog_variants
), keyed AS (
    SELECT *, _values || '␟' || CAST(row_number() OVER (PARTITION BY _values) AS VARCHAR) AS row_key
    FROM marked
)
SELECT product_name, brand, category, gramm_g, is_bulk, scent, template, suffix,
       CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws('|', '42', 'shuffle', CAST(row_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE), row_key) AS BIGINT) AS variant_seq
FROM keyed
