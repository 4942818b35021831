-- include: activity
-- include: evse_lake
WITH period AS (
    SELECT t.evse_id, t.cars / 28 AS daily_cars, t.occupied / 28 AS daily_occupancy,
           t.occupied / 28 / 60 * p.power AS daily_kwh
    FROM (SELECT evse_id, sum(day_cars) AS cars, sum(day_occupancy) AS occupied
          FROM daily_activity GROUP BY evse_id) t
    JOIN power p ON t.evse_id = p.evse_id
),
long AS (
    SELECT 'daily_cars' AS measure, daily_cars AS value FROM period
    UNION ALL SELECT 'daily_occupancy', daily_occupancy FROM period
    UNION ALL SELECT 'daily_kwh', daily_kwh FROM period
)
SELECT measure, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY measure
