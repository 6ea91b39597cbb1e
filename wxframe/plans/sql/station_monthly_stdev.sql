-- Sample standard deviation of temp per (year, month, station).
SELECT year, month, id AS inventoryId, stddev_samp(temp) AS stdev
FROM readings
GROUP BY year, month, id
