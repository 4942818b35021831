-- include: traffic
SELECT nr, nr_measuring_point, coordinate_east, coordinate_nord FROM point_coordinates
