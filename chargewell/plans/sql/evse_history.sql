-- include: evse_lake
WITH listings AS (
    SELECT OperatorID, OperatorName, r.ChargingStationId AS ChargingStationId, r.EvseID AS EvseID,
           r.Address.City AS City, r.Address.PostalCode AS PostalCode, r.Address.Street AS Street,
           TRY_CAST(trim(r.ChargingFacilities[1].power) AS DOUBLE) AS power,
           CAST(try_strptime(regexp_extract(source_file, 'evse_data_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS listed
    FROM evse_records
    WHERE r.EvseID IS NOT NULL AND listed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.EvseID, listed
                               ORDER BY source_file DESC, block_pos DESC, rec_pos DESC) = 1
),
versions AS (
    SELECT *, row(OperatorID, OperatorName, ChargingStationId, City, PostalCode, Street, power) AS v
    FROM listings
    WINDOW w AS (PARTITION BY EvseID ORDER BY listed)
    QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
)
SELECT OperatorID, OperatorName, ChargingStationId, EvseID, City, PostalCode, Street, power, listed AS valid_from,
       lead(listed) OVER (PARTITION BY EvseID ORDER BY listed) AS valid_to, valid_to IS NULL AS is_current
FROM versions
