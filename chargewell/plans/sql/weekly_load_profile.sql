-- include: samples
-- include: dim_evse
WITH slots AS (
    SELECT *, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour FROM samples
),
polls AS (
    SELECT weekday, hour, count(DISTINCT ts) AS n FROM slots GROUP BY ALL
)
SELECT canton_abbreviation, weekday, hour, count(*) AS n_samples, count(*) FILTER (WHERE occupied) AS n_occupied,
       count(*) FILTER (WHERE occupied) / count(*) AS occupancy_rate,
       coalesce(sum(power) FILTER (WHERE occupied), 0) / any_value(polls.n) AS avg_load_kw
FROM slots LEFT JOIN evse_canton USING (evse_id) LEFT JOIN power USING (evse_id) JOIN polls USING (weekday, hour)
GROUP BY canton_abbreviation, weekday, hour
