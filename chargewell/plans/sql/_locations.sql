locations AS (
    SELECT id AS charging_station_id,
           min({'lon': geometry.coordinates[1], 'lat': geometry.coordinates[2]}).lon AS coordinate_east,
           min({'lon': geometry.coordinates[1], 'lat': geometry.coordinates[2]}).lat AS coordinate_nord
    FROM station_features
    WHERE id IS NOT NULL AND geometry.coordinates[1] IS NOT NULL AND geometry.coordinates[2] IS NOT NULL
    GROUP BY id
)
