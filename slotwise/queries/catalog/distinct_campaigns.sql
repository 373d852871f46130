-- needs: campaigns_cleaned
SELECT campaign_id, campaign_name, start_date, end_date, revenue_type, goal_type,
       planned_impression, flight_impression_capping, campaign_duration_days,
       planned_daily_impressions, zones_per_campaign,
       coalesce(DATE '2025-05-01' BETWEEN start_date AND end_date, false) AS is_active,
       is_active AND planned_impression > 0 AND start_date < DATE '2025-05-01' AS is_monitored
FROM campaigns_cleaned
QUALIFY row_number() OVER (
    PARTITION BY campaign_id ORDER BY planned_impression DESC, flight_impression_capping DESC) = 1
