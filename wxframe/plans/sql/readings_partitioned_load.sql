-- Every delivered row, unchanged.
SELECT * FROM readings
