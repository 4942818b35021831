-- include: snapshot_rows
-- include: evse_lake
WITH all_samples AS (
    SELECT EvseID AS evse_id, ts, bool_or(EVSEStatus = 'Occupied') AS occupied
    FROM (SELECT EvseID, EVSEStatus, try_strptime(datetime, '%Y%m%d-%H%M%S') AS ts
          FROM (SELECT EvseID, EVSEStatus, datetime FROM status_history
                UNION ALL SELECT EvseID, EVSEStatus, datetime FROM snapshot_rows)
          WHERE EvseID IS NOT NULL AND EVSEStatus IS NOT NULL AND datetime IS NOT NULL)
    WHERE ts IS NOT NULL
    GROUP BY evse_id, ts
),
all_marked AS (
    SELECT evse_id, ts, occupied, CAST(ts AS DATE) AS date,
           lag(occupied) OVER (PARTITION BY evse_id ORDER BY ts) AS prev_occupied
    FROM all_samples
),
all_daily AS (
    SELECT evse_id, date,
           CAST(count(*) FILTER (WHERE occupied AND (prev_occupied IS NULL OR NOT prev_occupied)) AS BIGINT) AS day_cars,
           CAST(count(*) FILTER (WHERE occupied) AS BIGINT) AS day_occupancy
    FROM all_marked GROUP BY evse_id, date HAVING count(*) FILTER (WHERE occupied) >= 1
)
SELECT a.evse_id, a.date, a.day_cars, a.day_occupancy, a.day_occupancy / 60 * p.power AS day_kwh
FROM all_daily a JOIN power p ON a.evse_id = p.evse_id
WHERE a.evse_id <> '+41*002*152*1'
