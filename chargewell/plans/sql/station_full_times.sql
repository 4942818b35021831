-- include: readings
-- include: evse_lake
WITH located AS (
    SELECT ChargingStationId AS station, r.* FROM readings r JOIN evse_lake ON EvseID = evse_id
    WHERE ChargingStationId IS NOT NULL
),
polls AS (
    SELECT station, ts, bool_or(status = 'Occupied') AND NOT bool_or(status = 'Available') AS is_full
    FROM located GROUP BY station, ts
),
runs AS (
    SELECT station, count(*) AS n, min(ts) AS start
    FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts)
                    - row_number() OVER (PARTITION BY station, is_full ORDER BY ts) AS run FROM polls)
    WHERE is_full GROUP BY station, run
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY n DESC, start) = 1
)
SELECT station AS charging_station_id,
       (SELECT count(DISTINCT evse_id) FROM located l WHERE l.station = p.station) AS n_evses,
       count(*) AS n_polls, count(*) FILTER (WHERE is_full) AS n_full_polls,
       count(*) FILTER (WHERE is_full) / count(*) AS full_rate,
       coalesce(any_value(n), 0) AS longest_full_polls, any_value(start) AS longest_full_start
FROM polls p LEFT JOIN runs USING (station)
GROUP BY station
