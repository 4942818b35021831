-- include: usage
SELECT s.charging_station_id, s.sum_occupancy, s.sum_kwh, s.sum_cars, s.avg_occupancy_per_car,
       s.avg_kwh_per_car, l.coordinate_east AS longitude, l.coordinate_nord AS latitude
FROM (SELECT d.charging_station_id, CAST(sum(m) AS BIGINT) AS sum_occupancy,
             round_even(round(sum(k), 6), 0) AS sum_kwh, CAST(sum(c) AS BIGINT) AS sum_cars,
             round(CAST(sum(m) AS DOUBLE) / nullif(sum(c), 0), 0) AS avg_occupancy_per_car,
             round_even(round(sum(k) / nullif(sum(c), 0), 6), 0) AS avg_kwh_per_car
      FROM evse_totals t LEFT JOIN dim_evse d USING (evse_id)
      GROUP BY d.charging_station_id) s
LEFT JOIN locations l ON s.charging_station_id = l.charging_station_id
ORDER BY sum_kwh DESC NULLS FIRST, charging_station_id NULLS FIRST
