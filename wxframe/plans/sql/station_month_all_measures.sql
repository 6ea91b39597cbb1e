-- Monthly means of each numeric measure over its own valid values.
SELECT year, month, id AS inventoryId, count(*) AS n_rows,
  avg(CASE WHEN NOT isnan(temp) AND temp <> 9999.9 THEN temp END) AS temp,
  avg(CASE WHEN NOT isnan(dewp) AND dewp <> 9999.9 THEN dewp END) AS dewp,
  avg(CASE WHEN NOT isnan(slp) AND slp <> 9999.9 THEN slp END) AS slp,
  avg(CASE WHEN NOT isnan(visib) AND visib <> 999.9 THEN visib END) AS visib,
  avg(CASE WHEN NOT isnan(wdsp) AND wdsp <> 999.9 THEN wdsp END) AS wdsp,
  avg(CASE WHEN NOT isnan(gust) AND gust <> 999.9 THEN gust END) AS gust,
  avg(CASE WHEN NOT isnan(sndp) AND sndp <> 999.9 THEN sndp END) AS sndp
FROM readings
WHERE id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month, id
