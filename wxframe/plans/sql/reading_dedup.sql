-- Each distinct delivered row once.
SELECT DISTINCT * FROM readings
