-- include: pairs
WITH active AS (
    SELECT t.nr_measuring_point, t.nr, t.road FROM traffic_points t
    JOIN measuring_sites s ON s.Nr = t.nr_measuring_point WHERE s.Status = 'in Betrieb' AND t.road IS NOT NULL
),
months AS (
    SELECT a.road, m.month, sum(m.traffic) AS traffic
    FROM active a JOIN traffic_results r ON r.line_no = a.nr,
         LATERAL (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]) AS month,
                         unnest([r.Jan, r.Feb, r.Mrz, r.Apr, r.Mai, r.Jun, r.Jul, r.Aug, r.Sep, r.Okt, r.Nov, r.Dez]) AS traffic) m
    GROUP BY a.road, m.month
),
peak AS (
    SELECT road, month, traffic FROM months WHERE traffic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY road ORDER BY traffic DESC, month) = 1
),
near AS (
    SELECT a.road, count(DISTINCT p.evse_id) AS n FROM active a JOIN pairs p ON p.nr_measuring_point = a.nr_measuring_point
    WHERE p.distance_km <= 5 GROUP BY a.road
)
SELECT a.road, count(*) AS n_points, CAST(any_value(p.month) AS INTEGER) AS peak_month, CAST(any_value(p.traffic) AS BIGINT) AS peak_traffic,
       coalesce(any_value(n.n), 0) AS n_evses, any_value(p.traffic) / any_value(n.n) AS traffic_per_evse
FROM active a LEFT JOIN peak p ON p.road = a.road LEFT JOIN near n ON n.road = a.road GROUP BY a.road
