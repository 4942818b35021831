-- include: plants_lake
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'MainCategory' AS column_name, MainCategory AS value FROM plants_lake WHERE MainCategory IS NOT NULL
      UNION SELECT DISTINCT 'SubCategory', SubCategory FROM plants_lake WHERE SubCategory IS NOT NULL
      UNION SELECT DISTINCT 'Canton', Canton FROM plants_lake WHERE Canton IS NOT NULL)
