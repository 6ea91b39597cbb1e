-- Sample standard deviation of temp per (year, station).
SELECT year, id AS inventoryId, stddev_samp(temp) AS stdev
FROM readings
GROUP BY year, id
