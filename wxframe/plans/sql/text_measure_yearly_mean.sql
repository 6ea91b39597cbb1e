-- Yearly mean of the precipitation text read as a plain decimal number.
SELECT year, id AS inventoryId,
       avg(CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$')
                THEN CAST(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS avg
FROM readings
GROUP BY year, id
