-- Requests per submission month, station and measure.
SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE) AS submit_month,
       trim(station_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS station, lower(trim(column_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS col,
       count(*) AS n_requests, count(*) FILTER (WHERE grain = 'year') AS n_year_grain,
       count(*) FILTER (WHERE grain = 'month') AS n_month_grain
FROM requests GROUP BY 1, 2, 3
