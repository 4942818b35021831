-- include: activity
-- include: evse_lake
SELECT t.evse_id, t.cars / 28 AS daily_cars, t.occupied / 28 AS daily_occupancy,
       t.occupied / 28 / 60 * p.power AS daily_kwh
FROM (SELECT evse_id, sum(day_cars) AS cars, sum(day_occupancy) AS occupied
      FROM daily_activity GROUP BY evse_id) t
JOIN power p ON t.evse_id = p.evse_id
