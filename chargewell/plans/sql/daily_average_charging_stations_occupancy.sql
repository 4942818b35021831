-- include: usage
SELECT s.charging_station_id, round(s.a, 0) AS avg_occupancy, round_even(round(s.k, 6), 0) AS avg_kwh,
       round(s.c, 0) AS avg_cars, round(s.a / nullif(s.c, 0), 0) AS avg_occupancy_per_car,
       round_even(round(s.k / nullif(s.c, 0), 6), 0) AS avg_kwh_per_car,
       l.coordinate_east AS longitude, l.coordinate_nord AS latitude
FROM (SELECT d.charging_station_id, sum(a) AS a, sum(k) AS k, sum(c) AS c
      FROM (SELECT evse_id, avg(day_occupancy) AS a, avg(day_kwh) AS k, avg(day_cars) AS c
            FROM day GROUP BY evse_id) t
      LEFT JOIN dim_evse d USING (evse_id)
      GROUP BY d.charging_station_id) s
LEFT JOIN locations l ON s.charging_station_id = l.charging_station_id
ORDER BY avg_kwh DESC NULLS FIRST, charging_station_id NULLS FIRST
