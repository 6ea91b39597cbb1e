-- Yearly mean of temp per station, as the stream maintains it.
SELECT year, id AS inventoryId, avg(temp) AS avg
FROM readings
GROUP BY year, id
