WITH lists AS (
    SELECT download_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.products[*]') END AS products
    FROM product_docs
)
SELECT download_id, generate_subscripts(products, 1) AS product_no, unnest(products) AS product
FROM lists
