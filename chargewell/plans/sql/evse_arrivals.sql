-- include: activity
SELECT evse_id, ts AS arrival_time FROM marked
WHERE occupied AND (prev_occupied IS NULL OR NOT prev_occupied)
