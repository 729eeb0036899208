-- DuckDB respells numbers such as 1.50, so this holds for documents that write them in their shortest form.
SELECT download_id, product_no,
       if(json_exists(product, 'id'), product ->> 'id', 'N/A') AS id,
       if(json_exists(product, 'brand'), product ->> 'brand', 'N/A') AS brand,
       if(json_exists(product, 'price'), product ->> 'price', 'N/A') AS price,
       if(json_exists(product, 'colour'), product ->> 'colour', 'N/A') AS colour
FROM (${loads/products})
