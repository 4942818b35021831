-- include: day
SELECT evse_id, date, 'kwh' AS reason, day_occupancy, day_kwh, day_cars FROM day WHERE day_kwh > 1500
UNION ALL
SELECT evse_id, date, 'cars' AS reason, day_occupancy, day_kwh, day_cars FROM day WHERE day_cars > 10
