-- include: traffic
-- include: dim_evse
-- include: locations
evse_points AS (
    SELECT d.evse_id, d.charging_station_id, l.coordinate_east AS longitude, l.coordinate_nord AS latitude
    FROM dim_evse d LEFT JOIN locations l ON d.charging_station_id = l.charging_station_id
),
pairs AS (
    SELECT CAST(t.nr_measuring_point AS BIGINT) AS nr_measuring_point, e.evse_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(e.latitude - t.latitude) / 2), 2)
               + cos(radians(t.latitude)) * cos(radians(e.latitude))
                 * pow(sin(radians(e.longitude - t.longitude) / 2), 2)))) AS distance_km
    FROM traffic_points t CROSS JOIN evse_points e
    WHERE t.longitude IS NOT NULL AND t.latitude IS NOT NULL
      AND e.longitude IS NOT NULL AND e.latitude IS NOT NULL
),
ring_counts AS (
    SELECT t.nr_measuring_point, t.road, t.annual_average,
           CAST(count(p.evse_id) FILTER (WHERE p.distance_km <= 1) AS BIGINT) AS charging_stations_1km,
           CAST(count(p.evse_id) FILTER (WHERE p.distance_km > 1 AND p.distance_km <= 2) AS BIGINT) AS charging_stations_1_to_2km,
           CAST(count(p.evse_id) FILTER (WHERE p.distance_km > 2 AND p.distance_km <= 5) AS BIGINT) AS charging_stations_2_to_5km,
           CAST(count(p.evse_id) FILTER (WHERE p.distance_km > 5 AND p.distance_km <= 10) AS BIGINT) AS charging_stations_5_to_10km
    FROM traffic_points t LEFT JOIN pairs p ON t.nr_measuring_point = p.nr_measuring_point AND p.distance_km <= 10
    GROUP BY t.nr_measuring_point, t.road, t.annual_average
),
road_coverage AS (
    SELECT road AS national_road, CAST(coalesce(sum(annual_average), 0) AS BIGINT) AS monthly_traffic_average,
           CAST(sum(charging_stations_1km) AS BIGINT) AS charging_stations_1km,
           CAST(sum(charging_stations_1_to_2km) AS BIGINT) AS charging_stations_1_to_2km,
           CAST(sum(charging_stations_2_to_5km) AS BIGINT) AS charging_stations_2_to_5km,
           CAST(sum(charging_stations_5_to_10km) AS BIGINT) AS charging_stations_5_to_10km
    FROM ring_counts
    WHERE road IS NOT NULL AND (annual_average IS NULL OR annual_average <> 0)
    GROUP BY road
)
