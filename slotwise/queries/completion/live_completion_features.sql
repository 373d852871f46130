-- needs: campaign_pacing distinct_campaigns campaign_supply campaign_catch_up
-- needs: campaign_delivery fleet_daily
WITH per_flight AS (
    SELECT campaign_id, sum(served_impressions) / nullif(sum(active_tails), 0) AS rate
    FROM campaign_delivery JOIN fleet_daily USING (event_date)
    WHERE event_date <= DATE '2025-05-01'
    GROUP BY campaign_id
)
SELECT campaign_id, pacing_ratio, days_elapsed / campaign_duration_days AS fraction_elapsed,
       zones_per_campaign, planned_daily_impressions, coalesce(rate, 0) AS impressions_per_flight,
       least(needed_daily / greatest(delivered / days_elapsed, 1), 20) AS needed_vs_runway,
       avg_zone_zpr,
       CASE goal_type WHEN 'consideration' THEN 1 ELSE 0 END AS goal_type,
       CASE campaign_pacing.revenue_type WHEN 'paid' THEN 2 WHEN 'partner' THEN 1 ELSE 0 END
           AS revenue_type
FROM campaign_pacing
JOIN distinct_campaigns USING (campaign_id)
JOIN campaign_supply USING (campaign_id)
JOIN campaign_catch_up USING (campaign_id)
LEFT JOIN per_flight USING (campaign_id)
