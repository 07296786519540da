-- Every drive with its UTC date and month.
-- uses: drive_history
SELECT *, timezone('UTC', driven_at)::DATE AS drive_date,
       date_trunc('month', timezone('UTC', driven_at))::DATE AS drive_month
FROM drive_history
