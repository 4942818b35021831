-- include: evse_lake
WITH readings AS (
    SELECT EvseID AS evse_id, try_strptime("datetime", '%Y%m%d-%H%M%S') AS ts, EVSEStatus AS status FROM status_history
),
samples AS (
    SELECT evse_id, ts, CASE WHEN bool_or(status = 'Occupied') THEN 'Occupied' ELSE min(status) END AS status
    FROM readings WHERE evse_id IS NOT NULL AND ts IS NOT NULL AND status IS NOT NULL GROUP BY evse_id, ts
),
known AS (
    SELECT evse_id, ts, status = 'OutOfService' AS down,
           lag(status = 'OutOfService', 1, false) OVER (PARTITION BY evse_id ORDER BY ts) AS before,
           min(CASE WHEN status <> 'OutOfService' THEN ts END) OVER (PARTITION BY evse_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS up_again
    FROM samples WHERE status IN ('Available', 'Occupied', 'OutOfService')
)
SELECT e.OperatorID AS operator_id, count(DISTINCT k.evse_id) AS n_evses, count(*) FILTER (NOT down) / count(*) AS uptime_rate,
       count(*) FILTER (down AND NOT before) AS n_outages, count(*) FILTER (down AND NOT before AND up_again IS NULL) AS n_open_outages,
       avg(epoch(up_again) - epoch(ts)) FILTER (down AND NOT before) / 3600 AS mean_repair_hours
FROM known k LEFT JOIN evse_lake e ON k.evse_id = e.EvseID GROUP BY e.OperatorID
