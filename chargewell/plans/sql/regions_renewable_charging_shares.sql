-- include: shares
-- include: regions
SELECT r.region_name, sum(s.sum_kwh_at_charging_stations) AS sum_kwh_at_charging_stations,
       sum(s.renewable_power_kwh) AS renewable_power_kwh,
       round(100 * sum(s.sum_kwh_at_charging_stations / nullif(s.renewable_power_kwh, 0)), 4)
           AS percentage_renewable_energy,
       round(100 * sum(s.sum_kwh_at_charging_stations) / nullif(sum(s.renewable_power_kwh), 0), 4)
           AS percentage_of_totals
FROM canton_shares s LEFT JOIN regions r ON s.canton_abbreviation = r.canton_abbreviation
GROUP BY r.region_name
ORDER BY percentage_renewable_energy DESC NULLS FIRST, region_name NULLS FIRST
