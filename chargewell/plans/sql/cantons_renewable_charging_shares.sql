-- include: shares
SELECT canton_abbreviation, sum_kwh_at_charging_stations, renewable_power_kwh, percentage_renewable_energy
FROM canton_shares
ORDER BY percentage_renewable_energy DESC NULLS FIRST, canton_abbreviation NULLS FIRST
