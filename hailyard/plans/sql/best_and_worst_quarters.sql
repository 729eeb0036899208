SELECT service_type,
       first(year_quarter ORDER BY yoy_growth DESC, year_quarter) AS best_quarter, max(yoy_growth) AS best_growth,
       first(year_quarter ORDER BY yoy_growth, year_quarter) AS worst_quarter, min(yoy_growth) AS worst_growth
FROM (${plans/quarterly_revenue_growth})
WHERE yoy_growth IS NOT NULL
GROUP BY service_type
