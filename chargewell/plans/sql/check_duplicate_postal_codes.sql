-- include: postal
SELECT postal_code, CAST(count(DISTINCT canton_abbreviation) AS BIGINT) AS n_cantons,
       list_sort(list(DISTINCT canton_abbreviation)) AS cantons
FROM postal_dim GROUP BY postal_code HAVING count(DISTINCT canton_abbreviation) > 1
