-- include: dim_evse
SELECT evse_id, charging_station_id, operator_id, city, street, power, id_postal_code FROM dim_evse
