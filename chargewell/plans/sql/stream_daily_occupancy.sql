-- include: activity
SELECT evse_id, date, day_occupancy FROM daily_activity
