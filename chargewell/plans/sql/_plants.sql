-- include: postal_ext
plants_resolved AS (
    SELECT p.*, CASE p.SubCategory WHEN 'Biomass' THEN 1 WHEN 'Crude oil' THEN 2
                                   WHEN 'Hydroelectric power' THEN 3 WHEN 'Natural gas' THEN 4
                                   WHEN 'Nuclear energy' THEN 5 WHEN 'Photovoltaic' THEN 6
                                   WHEN 'Waste' THEN 7 WHEN 'Wind energy' THEN 8 END AS id_sub_category,
           l.id_postal_code
    FROM plants_lake p LEFT JOIN postal_lookup l ON p.PostCode = l.postal_code
),
plants AS (
    SELECT CAST(xtf_id AS BIGINT) AS xtf_id, CAST(id_postal_code AS BIGINT) AS id_postal_code,
           Municipality AS municipality, Canton AS canton_abbreviation,
           CAST(id_sub_category AS INTEGER) AS id_sub_category, TotalPower AS total_power,
           TotalPower * 24 * 30 * CASE id_sub_category WHEN 1 THEN 0.2692e0 WHEN 3 THEN 0.2922e0
                                                       WHEN 6 THEN 0.1005e0 WHEN 8 THEN 0.1875e0 END
               AS avg_monthly_production_kwh
    FROM plants_resolved
    WHERE xtf_id IS NOT NULL AND id_postal_code IS NOT NULL AND Municipality IS NOT NULL
      AND Canton IS NOT NULL AND id_sub_category IS NOT NULL AND TotalPower IS NOT NULL
)
