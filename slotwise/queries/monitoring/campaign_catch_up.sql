-- needs: campaign_pacing distinct_campaigns campaign_supply
SELECT campaign_id, greatest(planned - delivered, 0) AS remaining_impressions,
       greatest(end_date - DATE '2025-05-01', 1)::INTEGER AS remaining_days,
       remaining_impressions / remaining_days AS needed_daily, available_daily,
       CASE WHEN needed_daily <= available_daily THEN 'OK' ELSE 'At Risk' END AS feasibility
FROM campaign_pacing
JOIN distinct_campaigns USING (campaign_id)
JOIN campaign_supply USING (campaign_id)
