-- uses: resolved_names, campaign_playlists, map_catalog
WITH RECURSIVE wanted(endpoint, subject) AS (
    SELECT 'accounts', username FROM team_list ANTI JOIN resolved_names USING (username) WHERE username <> ''
    UNION
    SELECT 'details', map_uid FROM campaign_playlists ANTI JOIN map_details USING (map_uid) WHERE map_uid IS NOT NULL
    UNION
    SELECT 'records', map_id FROM map_catalog
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY subject) - 1 AS place,
           replace(replace(replace(url_encode(subject), '%20', '+'), '~', '%7E'), '%2A', '*') AS part
    FROM wanted
), filled AS (
    SELECT endpoint, place, part, place AS opener, length(part) AS used FROM numbered WHERE place % 200 = 0
    UNION ALL
    SELECT n.endpoint, n.place, n.part, if(used + 1 + length(n.part) < 7700, opener, n.place),
           if(used + 1 + length(n.part) < 7700, used + 1, 0) + length(n.part)
    FROM filled f JOIN numbered n ON n.endpoint = f.endpoint AND n.place = f.place + 1 AND n.place % 200 > 0
)
SELECT endpoint,
       if(max(used) < 7700, row_number() OVER (PARTITION BY endpoint ORDER BY max(used) >= 7700, opener), NULL)
           AS request_no,
       count(*) AS key_count, string_agg(part, ',' ORDER BY place) AS key_list
FROM filled
GROUP BY endpoint, opener
