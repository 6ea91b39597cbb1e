-- Mean of temp per (year, station, exact dew point value).
SELECT year, id AS inventoryId, dewp, avg(temp) AS avg
FROM readings
GROUP BY year, id, dewp
