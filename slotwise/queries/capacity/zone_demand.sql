-- needs: campaign_daily_demand distinct_placements distinct_campaigns
SELECT zone_name, event_date, sum(daily_demand) AS total_planned_daily_demand,
       count(*) AS booked_campaigns,
       coalesce(avg((revenue_type = 'paid')::INTEGER), 0) AS paid_ratio
FROM campaign_daily_demand
JOIN distinct_placements USING (campaign_id)
JOIN distinct_campaigns USING (campaign_id)
GROUP BY zone_name, event_date
