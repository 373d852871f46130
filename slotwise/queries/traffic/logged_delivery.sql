-- Delivery under the campaign attributes exactly as they were logged.
-- needs: dated_events
SELECT campaign_id, campaign_name, campaign_revenue_type, campaign_goal_type, campaign_type,
       zone_id, zone_name, icao_airline, event_date,
       count(*) FILTER (event_type = 'i') AS served_impressions,
       count(*) FILTER (event_type = 'i' AND is_clickable) AS clickable_impressions,
       count(*) FILTER (event_type = 'c') AS clicks,
       count(*) FILTER (event_type = 'i' AND is_video) AS video_impressions,
       count(*) FILTER (watch_event_type = 'SKIPPED') AS skip_cnt,
       count(*) FILTER (watch_event_type = 'COMPLETED') AS complete_cnt,
       max(dt) AS last_dt
FROM dated_events
GROUP BY ALL
