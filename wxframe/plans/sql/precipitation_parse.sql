-- Precipitation text split into amount and flag.
SELECT id, observed_at, ingested_at, CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END AS prcp_amount,
       CASE WHEN (CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END) IS NOT NULL AND regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([A-I])$', 1) <> ''
            THEN regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([A-I])$', 1) END AS prcp_flag,
       (CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END) IS NOT NULL AS prcp_ok
FROM readings
