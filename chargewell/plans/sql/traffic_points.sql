-- include: traffic
SELECT nr_measuring_point, nr, annual_average, road, canton_abbreviation, coordinate_east,
       coordinate_nord, longitude, latitude
FROM traffic_points
