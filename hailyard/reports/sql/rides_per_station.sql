SELECT ciclo_estacion_retiro, count(*) AS ride_count,
       row_number() OVER (ORDER BY count(*) DESC, ciclo_estacion_retiro) AS rank_no
FROM bike_rides
WHERE ciclo_estacion_retiro IS NOT NULL
GROUP BY ciclo_estacion_retiro
ORDER BY rank_no
