-- The pages that are asked for when each listing is walked from page 1, answered or not.
WITH RECURSIVE contents AS (
    SELECT DISTINCT ON (endpoint, fleet_id, page_no) endpoint, fleet_id, page_no,
           CASE WHEN json_valid(body) THEN body::JSON END AS page
    FROM api_pages
    WHERE http_status = 200
    ORDER BY attempt
),
pages AS (
    SELECT endpoint, fleet_id, page_no,
           coalesce(json_type(page) = if(endpoint = 'rides', 'ARRAY', 'OBJECT'), false) AS readable,
           if(endpoint = 'rides', json_extract(page, '$[*]'), json_extract(page, '$.results[*]')) AS records,
           if(endpoint = 'rides', len(records) > 0, (page ->> 'next') IS NOT NULL) AS leads_on
    FROM contents
),
asked AS (
    SELECT DISTINCT endpoint, fleet_id, 1::BIGINT AS page_no FROM api_pages
    UNION ALL
    SELECT endpoint, fleet_id, page_no + 1 FROM asked JOIN pages USING (endpoint, fleet_id, page_no) WHERE leads_on
)
SELECT *
FROM asked
LEFT JOIN pages USING (endpoint, fleet_id, page_no)
