-- include: traffic
SELECT nr_measuring_point, point_name, status, type_point, road, canton_abbreviation FROM measuring_points
