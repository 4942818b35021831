-- include: shares
SELECT s.canton_abbreviation, CAST(f.sum_ecars AS BIGINT) AS sum_ecars,
       round(100 * f.sum_ecars * 2000 / nullif(s.renewable_power_kwh, 0), 2) AS percentage_2000_kwh_per_car_year,
       round(100 * f.sum_ecars * 2500 / nullif(s.renewable_power_kwh, 0), 2) AS percentage_2500_kwh_per_car_year,
       s.renewable_power_kwh
FROM canton_shares s
LEFT JOIN (SELECT CASE Canton WHEN 'Zürich' THEN 'ZH' WHEN 'Bern' THEN 'BE' WHEN 'Luzern' THEN 'LU'
                       WHEN 'Uri' THEN 'UR' WHEN 'Schwyz' THEN 'SZ' WHEN 'Obwalden' THEN 'OW'
                       WHEN 'Nidwalden' THEN 'NW' WHEN 'Glarus' THEN 'GL' WHEN 'Zug' THEN 'ZG'
                       WHEN 'Fribourg' THEN 'FR' WHEN 'Solothurn' THEN 'SO' WHEN 'Basel-Stadt' THEN 'BS'
                       WHEN 'Basel-Landschaft' THEN 'BL' WHEN 'Schaffhausen' THEN 'SH'
                       WHEN 'Appenzell-Ausserrhoden' THEN 'AR' WHEN 'Appenzell-Innerrhoden' THEN 'AI'
                       WHEN 'Sankt Gallen' THEN 'SG' WHEN 'Graubünden' THEN 'GR' WHEN 'Aargau' THEN 'AG'
                       WHEN 'Thurgau' THEN 'TG' WHEN 'Ticino' THEN 'TI' WHEN 'Vaud' THEN 'VD'
                       WHEN 'Valais' THEN 'VS' WHEN 'Neuchâtel' THEN 'NE' WHEN 'Genève' THEN 'GE'
                       WHEN 'Jura' THEN 'JU' END AS canton_abbreviation,
                  sum(Stock2021) AS sum_ecars
           FROM vehicle_fleet WHERE Canton NOT IN ('Switzerland', 'Confederation') GROUP BY 1) f
  ON s.canton_abbreviation = f.canton_abbreviation
ORDER BY percentage_2500_kwh_per_car_year DESC NULLS FIRST, canton_abbreviation NULLS FIRST
