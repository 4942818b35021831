-- include: usage
SELECT s.charging_station_id, s.date, s.sum_occupancy, s.sum_kwh, s.sum_cars, s.avg_occupancy_per_car,
       s.avg_kwh_per_car, l.coordinate_east AS longitude, l.coordinate_nord AS latitude
FROM (SELECT d.charging_station_id, y.date, CAST(sum(y.day_occupancy) AS BIGINT) AS sum_occupancy,
             round_even(round(sum(y.day_kwh), 6), 0) AS sum_kwh, CAST(sum(y.day_cars) AS BIGINT) AS sum_cars,
             round(CAST(sum(y.day_occupancy) AS DOUBLE) / nullif(sum(y.day_cars), 0), 0) AS avg_occupancy_per_car,
             round_even(round(sum(y.day_kwh) / nullif(sum(y.day_cars), 0), 6), 0) AS avg_kwh_per_car
      FROM day y LEFT JOIN dim_evse d USING (evse_id)
      GROUP BY d.charging_station_id, y.date) s
LEFT JOIN locations l ON s.charging_station_id = l.charging_station_id
ORDER BY charging_station_id NULLS FIRST, date
