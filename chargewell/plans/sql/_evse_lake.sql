evse_blocks AS (
    SELECT source_file, unnest(EVSEData) AS b, unnest(generate_series(1, len(EVSEData))) AS block_pos
    FROM evse_master
),
evse_records AS (
    SELECT source_file, block_pos, b.OperatorID AS OperatorID, b.OperatorName AS OperatorName,
           unnest(b.EVSEDataRecord) AS r, unnest(generate_series(1, len(b.EVSEDataRecord))) AS rec_pos
    FROM evse_blocks
),
evse_lake AS (
    SELECT OperatorID, OperatorName, r.ChargingStationId AS ChargingStationId, r.EvseID AS EvseID,
           r.Address.City AS City, r.Address.PostalCode AS PostalCode, r.Address.Street AS Street,
           TRY_CAST(trim(r.ChargingFacilities[1].power) AS DOUBLE) AS power
    FROM evse_records
    WHERE r.EvseID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.EvseID
                               ORDER BY source_file DESC, block_pos DESC, rec_pos DESC) = 1
),
power AS (
    SELECT EvseID AS evse_id, power FROM evse_lake WHERE power IS NOT NULL
)
