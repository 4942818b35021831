-- include: pairs
SELECT nr_measuring_point, evse_id, distance_km FROM pairs WHERE distance_km <= 10
