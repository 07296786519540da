-- uses: valid_records
SELECT * FROM valid_records
