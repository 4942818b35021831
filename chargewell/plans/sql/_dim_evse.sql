-- include: evse_lake
-- include: postal_ext
dim_evse AS (
    SELECT e.EvseID AS evse_id, e.ChargingStationId AS charging_station_id, e.OperatorID AS operator_id,
           e.City AS city, e.Street AS street, CAST(trunc(e.power) AS INTEGER) AS power,
           CAST(l.id_postal_code AS BIGINT) AS id_postal_code
    FROM evse_lake e
    JOIN postal_lookup l
      ON l.postal_code = CASE WHEN regexp_full_match(trim(e.PostalCode), '[+-]?[0-9]+')
                              THEN TRY_CAST(trim(e.PostalCode) AS INTEGER) END
),
evse_canton AS (
    SELECT d.evse_id, p.canton_abbreviation
    FROM dim_evse d LEFT JOIN postal_ext p ON d.id_postal_code = p.id_postal_code
)
