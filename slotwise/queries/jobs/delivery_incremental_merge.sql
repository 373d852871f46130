-- needs: logged_delivery
SELECT campaign_id, campaign_name, lower(campaign_revenue_type) AS campaign_revenue_type,
       campaign_goal_type, campaign_type, zone_id, zone_name, icao_airline, event_date,
       sum(COLUMNS('_impressions$|^clicks$|_cnt$'))::BIGINT, max(last_dt) AS last_dt
FROM logged_delivery
GROUP BY ALL
