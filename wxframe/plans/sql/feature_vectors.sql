-- The aux-mean table with a one-element feature array; NULL or NaN becomes NaN.
SELECT year, id AS inventoryId, dewp, avg(temp) AS avg,
       [CASE WHEN dewp IS NULL OR isnan(dewp) THEN 'NaN'::DOUBLE ELSE dewp END] AS features
FROM readings
GROUP BY year, id, dewp
