-- include: plants
SELECT CAST(xtf_id AS BIGINT) AS xtf_id,
       CASE WHEN id_sub_category IS NULL THEN 'no_sub_category'
            WHEN id_postal_code IS NULL THEN 'no_postal_code'
            ELSE 'missing_value' END AS reason
FROM plants_resolved
WHERE id_sub_category IS NULL OR id_postal_code IS NULL OR Municipality IS NULL
   OR Canton IS NULL OR TotalPower IS NULL
