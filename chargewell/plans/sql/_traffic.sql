fact_traffic AS (
    SELECT line_no AS nr, Nr AS nr_measuring_point, DTV AS annual_average
    FROM traffic_results WHERE Nr NOT IN (546, 642, 720, 796)
),
measuring_points AS (
    SELECT Nr AS nr_measuring_point, Zaehlstellen_Bezeichnung AS point_name, Status AS status,
           Messstellentyp AS type_point, Strasse AS road, Kanton AS canton_abbreviation
    FROM measuring_sites WHERE Messstellentyp IS DISTINCT FROM 'nur Online'
),
point_coordinates AS (
    SELECT CAST(row_number() OVER (ORDER BY Nr) AS BIGINT) AS nr, Nr AS nr_measuring_point,
           Koordinate_Ost AS coordinate_east, Koordinate_Nord AS coordinate_nord
    FROM measuring_sites
    WHERE Messstellentyp IS DISTINCT FROM 'nur Online'
      AND Koordinate_Ost IS NOT NULL AND Koordinate_Nord IS NOT NULL
),
traffic_points AS (
    SELECT f.nr_measuring_point, f.nr, f.annual_average, m.road, m.canton_abbreviation,
           c.coordinate_east, c.coordinate_nord,
           round((2.6779094e0 + 4.728982e0 * u + 0.791484e0 * u * v + 0.1306e0 * u * v * v
                  - 0.0436e0 * u * u * u) * 100 / 36, 6) AS longitude,
           round((16.9023892e0 + 3.238272e0 * v - 0.270978e0 * u * u - 0.002528e0 * v * v
                  - 0.0447e0 * u * u * v - 0.0140e0 * v * v * v) * 100 / 36, 6) AS latitude
    FROM (SELECT nr_measuring_point, min(nr) AS nr, arg_min_null(annual_average, nr) AS annual_average
          FROM fact_traffic GROUP BY nr_measuring_point) f
    LEFT JOIN measuring_points m ON f.nr_measuring_point = m.nr_measuring_point
    LEFT JOIN (SELECT *, (CAST(coordinate_east AS DOUBLE) - 2600000) / 1e6 AS u,
                         (CAST(coordinate_nord AS DOUBLE) - 1200000) / 1e6 AS v
               FROM point_coordinates) c ON f.nr_measuring_point = c.nr_measuring_point
)
