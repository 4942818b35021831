-- include: postal
-- include: plants_lake
postal_new AS (
    SELECT DISTINCT PostCode AS postal_code, Canton AS canton_abbreviation
    FROM plants_lake
    WHERE PostCode IS NOT NULL AND Canton IS NOT NULL
      AND PostCode NOT IN (SELECT postal_code FROM postal_dim)
),
postal_ext AS (
    SELECT id_postal_code, postal_code, canton_abbreviation FROM postal_dim
    UNION ALL
    SELECT CAST((SELECT coalesce(max(id_postal_code), 0) FROM postal_dim)
                + row_number() OVER (ORDER BY postal_code, canton_abbreviation) AS BIGINT),
           postal_code, canton_abbreviation
    FROM postal_new
),
postal_lookup AS (
    SELECT postal_code, max(id_postal_code) AS id_postal_code FROM postal_ext GROUP BY postal_code
)
