-- include: plants
-- include: regions
SELECT r.region_name, sum(c.ren) AS renewable_power_region_kw, sum(c.tot) AS total_power_region_kw,
       sum(c.ren) / nullif(sum(c.tot), 0) AS share_renewables
FROM (SELECT canton_abbreviation,
             round_even(round(sum(total_power) FILTER (WHERE id_sub_category IN (1, 3, 6, 8)), 6), 0) AS ren,
             round_even(round(sum(total_power), 6), 0) AS tot
      FROM plants GROUP BY canton_abbreviation) c
LEFT JOIN regions r ON c.canton_abbreviation = r.canton_abbreviation
WHERE c.ren IS NOT NULL
GROUP BY r.region_name
ORDER BY region_name NULLS FIRST
