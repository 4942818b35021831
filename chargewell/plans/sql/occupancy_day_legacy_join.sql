-- include: activity
-- include: evse_lake
SELECT a.evse_id, a.date, a.day_cars, o.day_occupancy, o.day_occupancy / 60 * p.power AS day_kwh
FROM daily_activity a
JOIN daily_activity o ON a.evse_id = o.evse_id
JOIN power p ON a.evse_id = p.evse_id
WHERE a.day_cars > 0 AND a.evse_id <> '+41*002*152*1'
