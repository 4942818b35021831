-- requires: _pos
fleet_lake AS (
    SELECT CAST(row_number() OVER (ORDER BY _pos) - 1 AS BIGINT) AS id, Canton AS canton, VehicleGroup AS vehicle_group,
           FirstRegistration AS year_of_first_registration, Fuel AS fuel, Stock2021 AS count_2021
    FROM vehicle_fleet
),
cars AS (
    SELECT id, vehicle_group, year_of_first_registration, fuel, count_2021,
           CASE canton WHEN 'Zürich' THEN 'ZH' WHEN 'Bern' THEN 'BE' WHEN 'Luzern' THEN 'LU'
                       WHEN 'Uri' THEN 'UR' WHEN 'Schwyz' THEN 'SZ' WHEN 'Obwalden' THEN 'OW'
                       WHEN 'Nidwalden' THEN 'NW' WHEN 'Glarus' THEN 'GL' WHEN 'Zug' THEN 'ZG'
                       WHEN 'Fribourg' THEN 'FR' WHEN 'Solothurn' THEN 'SO' WHEN 'Basel-Stadt' THEN 'BS'
                       WHEN 'Basel-Landschaft' THEN 'BL' WHEN 'Schaffhausen' THEN 'SH'
                       WHEN 'Appenzell-Ausserrhoden' THEN 'AR' WHEN 'Appenzell-Innerrhoden' THEN 'AI'
                       WHEN 'Sankt Gallen' THEN 'SG' WHEN 'Graubünden' THEN 'GR' WHEN 'Aargau' THEN 'AG'
                       WHEN 'Thurgau' THEN 'TG' WHEN 'Ticino' THEN 'TI' WHEN 'Vaud' THEN 'VD'
                       WHEN 'Valais' THEN 'VS' WHEN 'Neuchâtel' THEN 'NE' WHEN 'Genève' THEN 'GE'
                       WHEN 'Jura' THEN 'JU' END AS canton_abbreviation
    FROM fleet_lake
    WHERE canton NOT IN ('Switzerland', 'Confederation')
)
