SELECT DISTINCT genero_usuario
FROM bike_rides
