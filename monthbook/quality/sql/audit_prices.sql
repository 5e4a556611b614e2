WITH products AS (
    SELECT level_1, level_2, concat_key, count(*) AS cart_rows, sum(add_to_cart_qty)::BIGINT AS cart_qty
    FROM {{patched_ecommerce}}
    WHERE origin = 'table' AND fate = 'kept' AND add_to_cart_qty > 0
    GROUP BY ALL
), prices AS (
    SELECT map_key AS concat_key, count(*) AS listed, min(price) AS price
    FROM code_maps WHERE map_name = 'price' GROUP BY ALL
)
SELECT products.*, coalesce(listed, 0) AS price_rows,
       CASE WHEN listed IS NULL THEN 'missing'
            WHEN listed > 1 THEN 'repeated'
            WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\.[0-9][0-9]?)?') THEN 'ok'
            ELSE 'unreadable' END AS finding,
       count(*) OVER (PARTITION BY concat_key) > 1 AS key_collision
FROM products
LEFT JOIN prices USING (concat_key)
