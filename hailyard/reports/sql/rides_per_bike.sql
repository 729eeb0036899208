SELECT bici, count(*) AS ride_count, row_number() OVER (ORDER BY count(*) DESC, bici) AS rank_no
FROM bike_rides
WHERE bici IS NOT NULL
GROUP BY bici
ORDER BY rank_no
