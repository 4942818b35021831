-- include: usage
-- include: regions
SELECT r.region_name, CAST(sum(m) AS BIGINT) AS sum_occupancy,
       round_even(round(sum(k), 6), 0) AS sum_kwh, CAST(sum(c) AS BIGINT) AS sum_cars,
       round(CAST(sum(m) AS DOUBLE) / nullif(sum(c), 0), 0) AS avg_occupancy_per_car,
       round_even(round(sum(k) / nullif(sum(c), 0), 6), 0) AS avg_kwh_per_car
FROM evse_totals t
LEFT JOIN evse_canton e USING (evse_id)
LEFT JOIN regions r ON e.canton_abbreviation = r.canton_abbreviation
GROUP BY r.region_name
ORDER BY sum_kwh DESC NULLS FIRST, region_name NULLS FIRST
