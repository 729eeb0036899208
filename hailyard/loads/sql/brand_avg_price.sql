WITH prices AS (
    SELECT brand,
           CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN (trim(price)::DECIMAL(28, 9) * 1000000000)::HUGEINT
           END AS billionths
    FROM (${loads/products_keep_columns})
),
totals AS (
    SELECT brand, sum(billionths) AS total, nullif(count(billionths), 0) * 10000000 AS cent
    FROM prices
    GROUP BY brand
)
SELECT brand, sign(total) * ((2 * abs(total) + cent) // (2 * cent)) / 100 AS avg_price
FROM totals
ORDER BY avg_price DESC NULLS LAST, brand NULLS FIRST
