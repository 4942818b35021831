-- include: activity
-- include: evse_lake
day AS (
    SELECT a.evse_id, a.date, a.day_cars, a.day_occupancy, a.day_occupancy / 60 * p.power AS day_kwh
    FROM daily_activity a JOIN power p ON a.evse_id = p.evse_id
    WHERE a.evse_id <> '+41*002*152*1'
)
