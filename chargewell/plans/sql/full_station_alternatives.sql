-- include: readings
-- include: evse_lake
-- include: locations
WITH polls AS (
    SELECT ChargingStationId AS station, ts, bool_or(status = 'Occupied') AS occupied,
           count(*) FILTER (WHERE status = 'Available') AS n_free
    FROM readings JOIN evse_lake ON EvseID = evse_id
    WHERE ChargingStationId IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT polls.*, radians(coordinate_east) AS lon, radians(coordinate_nord) AS lat
    FROM polls LEFT JOIN locations
      ON charging_station_id = station AND abs(coordinate_east) <= 180 AND abs(coordinate_nord) <= 90
),
pairs AS (
    SELECT f.station, f.ts, c.station AS other, c.n_free,
           2 * 6371 * asin(sqrt(least(1, sin((c.lat - f.lat) / 2) ^ 2
                                         + cos(f.lat) * cos(c.lat) * sin((c.lon - f.lon) / 2) ^ 2))) AS km
    FROM placed f JOIN placed c ON c.ts = f.ts AND c.n_free > 0 AND c.lon IS NOT NULL
    WHERE f.occupied AND f.n_free = 0 AND f.lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.station, f.ts ORDER BY km, other) = 1
)
SELECT station AS charging_station_id, ts AS poll_time, other AS alternative_station_id, km AS distance_km, pairs.n_free
FROM polls LEFT JOIN pairs USING (station, ts)
WHERE occupied AND polls.n_free = 0
