-- Number of distinct (year, station, dew point) triples.
SELECT count(*) AS n_rows
FROM (SELECT DISTINCT year, id, dewp FROM readings)
