-- include: pairs
SELECT nr_measuring_point, road, annual_average, charging_stations_1km, charging_stations_1_to_2km,
       charging_stations_2_to_5km, charging_stations_5_to_10km
FROM ring_counts
