SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT 'Status' AS column_name, Status AS value FROM measuring_sites
    UNION ALL SELECT 'Messstellentyp', Messstellentyp FROM measuring_sites
    UNION ALL SELECT 'Kanton', Kanton FROM measuring_sites
    UNION ALL SELECT 'Strasse', Strasse FROM measuring_sites)
WHERE value IS NOT NULL
GROUP BY 1, 2
ORDER BY column_name, n DESC, value
