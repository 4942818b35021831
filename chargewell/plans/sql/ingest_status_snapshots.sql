-- include: snapshot_rows
SELECT OperatorID, OperatorName, EvseID, EVSEStatus, datetime FROM snapshot_rows
