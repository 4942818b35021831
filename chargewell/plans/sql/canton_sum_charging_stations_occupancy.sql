-- include: usage
SELECT canton_abbreviation, sum_occupancy, sum_kwh, sum_cars, avg_occupancy_per_car, avg_kwh_per_car
FROM canton_usage
ORDER BY sum_kwh DESC NULLS FIRST, canton_abbreviation NULLS FIRST
