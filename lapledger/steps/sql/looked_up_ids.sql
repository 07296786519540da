-- uses: lookup_entries
SELECT * FROM lookup_entries
