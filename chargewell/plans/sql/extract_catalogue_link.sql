SELECT response_id,
       CASE WHEN p0 >= 0 AND h > 0 AND z > 0 AND z > h THEN substr(w, h, z + 4 - h) END AS download_url
FROM (SELECT response_id, p0, w, instr(w, 'https') AS h, instr(w, '.zip') AS z
      FROM (SELECT response_id, p0,
                   substr(body, greatest(p0 - 80, 0) + 1, p0 + 80 - greatest(p0 - 80, 0)) AS w
            FROM (SELECT response_id, body, instr(body, 'gpkg') - 1 AS p0 FROM catalogue_responses)))
