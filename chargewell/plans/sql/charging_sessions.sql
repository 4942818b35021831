-- include: samples
-- include: evse_lake
SELECT evse_id, min(ts) AS start_time, max(ts) AS last_occupied_time,
       CASE WHEN bool_or(next_ts IS NULL) THEN NULL ELSE max(next_ts) END AS end_time,
       count(*) AS occupied_minutes, count(*) / 60 * any_value(power) AS kwh
FROM (SELECT *, lead(ts) OVER (PARTITION BY evse_id ORDER BY ts) AS next_ts,
             row_number() OVER (PARTITION BY evse_id ORDER BY ts)
             - row_number() OVER (PARTITION BY evse_id, occupied ORDER BY ts) AS run
      FROM samples)
LEFT JOIN power USING (evse_id)
WHERE occupied
GROUP BY evse_id, run
