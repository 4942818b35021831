-- include: day
-- include: dim_evse
-- include: locations
evse_totals AS (
    SELECT evse_id, sum(day_occupancy) AS m, sum(day_kwh) AS k, sum(day_cars) AS c
    FROM day GROUP BY evse_id
),
canton_usage AS (
    SELECT canton_abbreviation, CAST(sum(m) AS BIGINT) AS sum_occupancy,
           round_even(round(sum(k), 6), 0) AS sum_kwh, CAST(sum(c) AS BIGINT) AS sum_cars,
           round(CAST(sum(m) AS DOUBLE) / nullif(sum(c), 0), 0) AS avg_occupancy_per_car,
           round_even(round(sum(k) / nullif(sum(c), 0), 6), 0) AS avg_kwh_per_car
    FROM evse_totals t LEFT JOIN evse_canton e USING (evse_id)
    GROUP BY canton_abbreviation
)
