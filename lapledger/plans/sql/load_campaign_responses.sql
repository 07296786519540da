-- uses: response_entries
WITH campaigns AS (
    SELECT response_id, entry_pos AS campaign_pos,
           CASE WHEN endpoint = 'club' AND json_type(entry, '$.campaignId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(entry ->> '$.campaignId' AS BIGINT)
           END AS campaign_id,
           CASE WHEN endpoint = 'club' THEN entry -> '$.campaign' ELSE entry END AS page
    FROM response_entries
    WHERE endpoint IN ('official', 'club')
), entries AS (
    SELECT *, unnest(json_extract(page, '$.playlist[*]')) ->> '$.mapUid' AS map_uid,
           generate_subscripts(json_extract(page, '$.playlist[*]'), 1) - 1 AS map_pos
    FROM campaigns
)
SELECT response_id, campaign_pos, map_pos, campaign_id, page ->> '$.name' AS campaign, map_uid, map_id
FROM entries LEFT JOIN (SELECT DISTINCT * FROM map_details) USING (map_uid)
