-- include: samples
WITH flips AS (
    SELECT evse_id, CAST(ts AS DATE) AS date, occupied,
           lag(occupied) OVER (PARTITION BY evse_id, CAST(ts AS DATE) ORDER BY ts) AS prev
    FROM samples
), days AS (
    SELECT evse_id, date, count(*) AS samples,
           count(*) FILTER (WHERE occupied <> prev) AS flips
    FROM flips GROUP BY evse_id, date
)
SELECT evse_id, date, samples, flips, CAST(flips AS DOUBLE) / (samples - 1) AS flip_share
FROM days
WHERE samples >= 6 AND flips >= 0.8 * (samples - 1)
ORDER BY date, evse_id
