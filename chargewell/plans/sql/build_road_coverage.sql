-- include: pairs
SELECT * FROM road_coverage ORDER BY monthly_traffic_average DESC, national_road
