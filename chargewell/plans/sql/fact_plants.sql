-- include: plants
SELECT xtf_id, id_postal_code, municipality, canton_abbreviation, id_sub_category, total_power,
       avg_monthly_production_kwh
FROM plants
