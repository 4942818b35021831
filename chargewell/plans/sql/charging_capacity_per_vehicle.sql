-- include: dim_evse
-- include: cars
-- include: regions
WITH areas AS (
    SELECT 'canton' AS level, canton_abbreviation AS area, canton_abbreviation FROM regions
    UNION ALL SELECT 'region', region_name, canton_abbreviation FROM regions
),
chargers AS (
    SELECT l.level, a.area, count(DISTINCT charging_station_id) AS n_stations, count(*) AS n_evses, sum(power) AS kw
    FROM dim_evse JOIN evse_canton USING (evse_id) CROSS JOIN (VALUES ('canton'), ('region')) l(level)
    LEFT JOIN areas a ON a.level = l.level AND a.canton_abbreviation = evse_canton.canton_abbreviation
    GROUP BY l.level, a.area
),
vehicles AS (
    SELECT l.level, a.area, sum(count_2021) AS n
    FROM cars CROSS JOIN (VALUES ('canton'), ('region')) l(level)
    LEFT JOIN areas a ON a.level = l.level AND a.canton_abbreviation = cars.canton_abbreviation
    WHERE fuel = 'Electricity'
    GROUP BY l.level, a.area
)
SELECT k.level, k.area, coalesce(n_stations, 0) AS n_stations, coalesce(n_evses, 0) AS n_evses,
       CAST(coalesce(kw, 0) AS BIGINT) AS capacity_kw, CAST(coalesce(n, 0) AS BIGINT) AS electric_vehicles,
       coalesce(kw, 0) / nullif(coalesce(n, 0), 0) AS kw_per_vehicle,
       coalesce(n, 0) / nullif(coalesce(n_evses, 0), 0) AS vehicles_per_evse
FROM (SELECT DISTINCT level, area FROM areas UNION ALL VALUES ('canton', NULL), ('region', NULL)) k
LEFT JOIN chargers c ON c.level = k.level AND c.area IS NOT DISTINCT FROM k.area
LEFT JOIN vehicles v ON v.level = k.level AND v.area IS NOT DISTINCT FROM k.area
