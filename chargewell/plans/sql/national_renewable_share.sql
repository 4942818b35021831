-- include: plants
SELECT renewable_power_kw, total_power_kw,
       CASE WHEN total_power_kw <> 0 THEN renewable_power_kw / total_power_kw END AS share_renewables
FROM (SELECT sum(total_power) FILTER (WHERE id_sub_category IN (1, 3, 6, 8)) AS renewable_power_kw,
             sum(total_power) AS total_power_kw
      FROM plants)
