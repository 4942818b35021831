-- include: pairs
SELECT CAST(t.nr_measuring_point AS BIGINT) AS nr_measuring_point, road, canton_abbreviation, annual_average,
       charging_station_id AS nearest_station_id, distance_km
FROM traffic_points t LEFT JOIN (
    SELECT nr_measuring_point, charging_station_id, distance_km
    FROM pairs JOIN evse_points USING (evse_id)
    QUALIFY row_number() OVER (PARTITION BY nr_measuring_point ORDER BY distance_km, charging_station_id) = 1
) n ON n.nr_measuring_point = t.nr_measuring_point
ORDER BY distance_km DESC NULLS LAST, annual_average DESC NULLS LAST
