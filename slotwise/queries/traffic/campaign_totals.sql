-- needs: scoped_events
SELECT campaign_id, campaign_name, campaign_revenue_type, campaign_goal_type, icao_airline,
       count(DISTINCT zone_id) AS zones_per_campaign,
       count(*) FILTER (event_type = 'i') AS total_served_impressions
FROM scoped_events
GROUP BY ALL
