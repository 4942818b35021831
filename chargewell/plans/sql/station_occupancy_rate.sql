-- include: samples
-- include: dim_evse
SELECT d.charging_station_id, s.date, CAST(sum(s.n) AS BIGINT) AS samples,
       CAST(sum(s.o) AS BIGINT) AS occupied_samples,
       CAST(sum(s.o) AS DOUBLE) / nullif(sum(s.n), 0) AS occupancy_rate
FROM (SELECT evse_id, CAST(ts AS DATE) AS date, count(*) AS n,
             count(*) FILTER (WHERE occupied) AS o
      FROM samples GROUP BY evse_id, CAST(ts AS DATE)) s
LEFT JOIN dim_evse d USING (evse_id)
GROUP BY d.charging_station_id, s.date
ORDER BY charging_station_id NULLS FIRST, date
