-- include: cars
SELECT id, canton, vehicle_group, year_of_first_registration, fuel, count_2021 FROM fleet_lake
