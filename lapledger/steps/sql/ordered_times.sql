-- uses: counting_times
SELECT *, row_number() OVER (ORDER BY map_id, record_time, account_id) AS line_no FROM counting_times
