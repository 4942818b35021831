SELECT CAST(row_number() OVER (ORDER BY evse_id, sample_time) AS INTEGER) AS position,
       evse_id, sample_time, status
FROM (SELECT EvseID AS evse_id, try_strptime(datetime, '%Y%m%d-%H%M%S') AS sample_time,
             CASE WHEN bool_or(EVSEStatus = 'Occupied') THEN 'Occupied' ELSE min(EVSEStatus) END AS status
      FROM status_history
      WHERE EvseID IS NOT NULL AND EVSEStatus IS NOT NULL AND datetime IS NOT NULL
        AND try_strptime(datetime, '%Y%m%d-%H%M%S') IS NOT NULL
      GROUP BY 1, 2)
ORDER BY evse_id, sample_time
LIMIT 100
