-- needs: campaign_totals distinct_campaigns
SELECT served.*, planned_impression, end_date, revenue_type, goal_type,
       (total_served_impressions < planned_impression)::INTEGER AS label,
       round_even(total_served_impressions / planned_impression * 100 * 100, 0) / 100
           AS delivery_pct
FROM (
    SELECT campaign_id, min(campaign_name) AS campaign_name,
           max(zones_per_campaign) AS zones_per_campaign,
           sum(total_served_impressions)::BIGINT AS total_served_impressions
    FROM campaign_totals GROUP BY campaign_id
) AS served
JOIN distinct_campaigns USING (campaign_id)
WHERE end_date <= DATE '2025-05-01' AND planned_impression > 0
