-- include: traffic
SELECT nr, nr_measuring_point, annual_average FROM fact_traffic
