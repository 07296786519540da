-- Every landed response with its verdict, and what stands where its list should.
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(listed) = 'ARRAY' THEN 'ok'
            ELSE 'wrong_shape'
       END AS verdict
FROM (
    SELECT *,
           CASE WHEN endpoint = 'records' THEN document -> '$'
                WHEN endpoint = 'official' THEN document -> '$.campaignList'
                WHEN endpoint = 'club' THEN document -> '$.clubCampaignList'
                WHEN endpoint IN ('details', 'favorites') THEN document -> '$.mapList'
           END AS listed
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM landed_responses)
)
