-- One row per inventory row and month.
SELECT usaf || wban AS station_id, year, 1 AS month, jan AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 2 AS month, feb AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 3 AS month, mar AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 4 AS month, apr AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 5 AS month, may AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 6 AS month, jun AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 7 AS month, jul AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 8 AS month, aug AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 9 AS month, sep AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 10 AS month, oct AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 11 AS month, nov AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 12 AS month, dec AS n_claimed FROM station_inventory
