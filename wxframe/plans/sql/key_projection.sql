-- Every delivered row with the station code renamed to inventoryId.
SELECT id AS inventoryId, year, month, day, observed_at, report_type, temp, dewp, slp, visib,
       wdsp, gust, prcp, sndp, frshtt, source_file, ingested_at
FROM readings
