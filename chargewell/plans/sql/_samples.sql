samples AS (
    SELECT EvseID AS evse_id, ts, bool_or(EVSEStatus = 'Occupied') AS occupied
    FROM (SELECT EvseID, EVSEStatus, try_strptime(datetime, '%Y%m%d-%H%M%S') AS ts
          FROM status_history
          WHERE EvseID IS NOT NULL AND EVSEStatus IS NOT NULL AND datetime IS NOT NULL)
    WHERE ts IS NOT NULL
    GROUP BY evse_id, ts
)
