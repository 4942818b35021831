-- include: pairs
SELECT nr_measuring_point, ring, n_chargers FROM (
    SELECT nr_measuring_point, '1km' AS ring, charging_stations_1km AS n_chargers FROM ring_counts
    UNION ALL SELECT nr_measuring_point, '1_to_2km', charging_stations_1_to_2km FROM ring_counts
    UNION ALL SELECT nr_measuring_point, '2_to_5km', charging_stations_2_to_5km FROM ring_counts
    UNION ALL SELECT nr_measuring_point, '5_to_10km', charging_stations_5_to_10km FROM ring_counts)
WHERE n_chargers <> 0
