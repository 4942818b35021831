-- include: plants
SELECT xtf_id, id_sub_category,
       CASE WHEN id_sub_category IN (2, 4, 5, 7) THEN 'unexpected_production' ELSE 'missing_production' END AS reason
FROM plants
WHERE (id_sub_category IN (2, 4, 5, 7) AND avg_monthly_production_kwh IS NOT NULL)
   OR (id_sub_category IN (1, 3, 6, 8) AND avg_monthly_production_kwh IS NULL)
