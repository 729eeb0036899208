SELECT endpoint, fleet_id, page_no AS last_page,
       CASE readable WHEN true THEN 'complete' WHEN false THEN 'unreadable' ELSE 'no_answer' END AS outcome
FROM (${loads/api_pages_reached})
WHERE leads_on IS NOT TRUE
