plants_lake AS (
    SELECT xtf_id, PostCode, Municipality, Canton,
           CASE WHEN regexp_full_match(substr(BeginningOfOperation, 1, 4), '[+-]?[0-9]+')
                THEN TRY_CAST(substr(BeginningOfOperation, 1, 4) AS INTEGER) END AS BeginningOfOperation,
           CASE MainCategory WHEN 'maincat_1' THEN 'Hydroelectric power'
                             WHEN 'maincat_2' THEN 'Other renewable energies'
                             WHEN 'maincat_3' THEN 'Nuclear energy'
                             WHEN 'maincat_4' THEN 'Fossil fuel' END AS MainCategory,
           CASE SubCategory WHEN 'subcat_1' THEN 'Hydroelectric power'
                            WHEN 'subcat_2' THEN 'Photovoltaic'
                            WHEN 'subcat_3' THEN 'Wind energy'
                            WHEN 'subcat_4' THEN 'Biomass'
                            WHEN 'subcat_5' THEN 'Geothermal energy'
                            WHEN 'subcat_6' THEN 'Nuclear energy'
                            WHEN 'subcat_7' THEN 'Crude oil'
                            WHEN 'subcat_8' THEN 'Natural gas'
                            WHEN 'subcat_9' THEN 'Coal'
                            WHEN 'subcat_10' THEN 'Waste' END AS SubCategory,
           InitialPower, TotalPower
    FROM power_plants
)
