-- include: cars
SELECT id, vehicle_group, year_of_first_registration, fuel, count_2021, canton_abbreviation FROM cars
