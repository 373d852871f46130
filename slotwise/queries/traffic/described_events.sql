-- Every log row with its date and flags.
SELECT *,
       CASE WHEN regexp_matches(event_timestamp, '^[0-9]{8}') AND event_timestamp[:4] <> '0000'
            THEN try_strptime(event_timestamp[:8], '%Y%m%d')::DATE END AS event_date,
       coalesce(trim(lower(campaign_type), ' ') = 'video', false) AS is_video,
       NOT is_video AND campaign_goal_type IS NOT DISTINCT FROM 'consideration' AS is_clickable
FROM ad_events
