-- uses: map_records
WITH entries AS (SELECT DISTINCT map_id, team, player_id, record_time // 1000 AS seconds FROM map_records)
SELECT a.team, b.team AS opponent, count(DISTINCT a.map_id) AS maps, count(*) FILTER (a.seconds < b.seconds) AS wins,
       count(*) FILTER (a.seconds = b.seconds) AS draws, count(*) FILTER (a.seconds > b.seconds) AS losses
FROM entries a JOIN entries b ON a.map_id = b.map_id AND a.team <> b.team
GROUP BY ALL
