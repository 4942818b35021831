-- include: plants_lake
SELECT xtf_id, PostCode, Municipality, Canton, BeginningOfOperation, MainCategory, SubCategory,
       InitialPower, TotalPower
FROM plants_lake
