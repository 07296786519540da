-- uses: personal_bests, map_catalog
SELECT map_id, account_id, record_time, map_name, campaign FROM personal_bests JOIN map_catalog USING (map_id)
