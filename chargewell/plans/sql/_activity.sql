-- include: samples
marked AS (
    SELECT evse_id, ts, occupied, CAST(ts AS DATE) AS date,
           lag(occupied) OVER (PARTITION BY evse_id ORDER BY ts) AS prev_occupied
    FROM samples
),
daily_activity AS (
    SELECT evse_id, date,
           CAST(count(*) FILTER (WHERE occupied AND (prev_occupied IS NULL OR NOT prev_occupied)) AS BIGINT) AS day_cars,
           CAST(count(*) FILTER (WHERE occupied) AS BIGINT) AS day_occupancy
    FROM marked
    GROUP BY evse_id, date
    HAVING count(*) FILTER (WHERE occupied) >= 1
)
