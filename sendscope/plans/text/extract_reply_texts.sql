WITH parsed AS (
    SELECT *,
           CASE WHEN json_valid(reply_body) THEN reply_body END AS body,
           coalesce(json_type(body, '$.choices[#-1].message.content'), 'absent') AS content_type
    FROM model_replies
)
SELECT reply_id, campaign_id, preset,
       CASE WHEN content_type IN ('VARCHAR', 'NULL')
            THEN json_extract_string(body, '$.choices[#-1].message.content')
            ELSE '' END AS generated_text,
       content_type NOT IN ('VARCHAR', 'NULL') AS failed
FROM parsed
