-- include: plants_lake
SELECT MainCategory AS main_category, BeginningOfOperation AS start_year,
       CAST(count(*) AS BIGINT) AS n_plants, coalesce(sum(TotalPower), 0) AS sum_total_power,
       avg(TotalPower) AS mean_total_power
FROM plants_lake
WHERE MainCategory IS NOT NULL AND BeginningOfOperation IS NOT NULL
GROUP BY 1, 2
