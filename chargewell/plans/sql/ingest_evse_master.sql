-- include: evse_lake
SELECT OperatorID, OperatorName, ChargingStationId, EvseID, City, PostalCode, Street, power FROM evse_lake
