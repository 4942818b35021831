-- include: pairs
SELECT evse_id, charging_station_id, longitude, latitude FROM evse_points
