-- include: traffic
SELECT CAST(t.nr_measuring_point AS BIGINT) AS nr_measuring_point,
       CASE WHEN t.nr_measuring_point NOT IN (SELECT nr_measuring_point FROM measuring_points)
            THEN 'no_site' ELSE 'no_coordinates' END AS reason
FROM traffic_points t
WHERE t.longitude IS NULL OR t.latitude IS NULL
