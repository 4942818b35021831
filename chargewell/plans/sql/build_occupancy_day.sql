-- include: day
SELECT evse_id, date, day_cars, day_occupancy, day_kwh FROM day
