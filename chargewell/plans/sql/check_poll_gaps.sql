-- include: samples
WITH polls AS (
    SELECT DISTINCT ts FROM samples
), spaced AS (
    SELECT prev_ts, ts, epoch(ts) - epoch(prev_ts) AS secs
    FROM (SELECT lag(ts) OVER (ORDER BY ts) AS prev_ts, ts FROM polls)
    WHERE prev_ts IS NOT NULL
), usual AS (
    SELECT minutes
    FROM (SELECT greatest(CAST(round(secs / 60.0) AS BIGINT), 1) AS minutes, count(*) AS n
          FROM spaced GROUP BY 1)
    ORDER BY n DESC, minutes ASC
    LIMIT 1
)
SELECT s.prev_ts AS gap_start, s.ts AS gap_end, s.secs / 60.0 AS gap_minutes,
       u.minutes AS poll_interval_minutes,
       CAST(round(s.secs / (u.minutes * 60.0)) AS BIGINT) - 1 AS missing_polls
FROM spaced s, usual u
WHERE s.secs > 1.5 * u.minutes * 60
ORDER BY gap_start
