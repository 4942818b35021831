readings AS (
    SELECT EvseID AS evse_id, ts,
           CASE WHEN bool_or(EVSEStatus = 'Occupied') THEN 'Occupied' ELSE min(EVSEStatus) END AS status
    FROM (SELECT EvseID, EVSEStatus, try_strptime(datetime, '%Y%m%d-%H%M%S') AS ts FROM status_history)
    WHERE EvseID IS NOT NULL AND EVSEStatus IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
