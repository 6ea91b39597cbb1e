-- Mean of temp per (year, month, station, exact dew point value).
SELECT year, month, id AS inventoryId, dewp, avg(temp) AS avg
FROM readings
GROUP BY year, month, id, dewp
