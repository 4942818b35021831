-- include: usage
-- include: plants
canton_shares AS (
    SELECT u.canton_abbreviation, u.sum_kwh AS sum_kwh_at_charging_stations, p.renewable_power_kwh,
           round(100 * u.sum_kwh / nullif(p.renewable_power_kwh, 0), 4) AS percentage_renewable_energy
    FROM canton_usage u
    LEFT JOIN (SELECT canton_abbreviation,
                      round_even(round(sum(avg_monthly_production_kwh), 6), 0) AS renewable_power_kwh
               FROM plants WHERE id_sub_category IN (1, 3, 6, 8)
               GROUP BY canton_abbreviation) p
      ON u.canton_abbreviation = p.canton_abbreviation
)
