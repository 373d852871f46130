-- needs: distinct_campaigns distinct_placements baseline_capacity zone_performance
SELECT campaign_id, count(zone_name) AS booked_zones,
       coalesce(sum(baseline_capacity.daily_capacity), 0) AS available_daily,
       avg(coalesce(monitoring_zpr, 1)) AS avg_zone_zpr
FROM distinct_campaigns
LEFT JOIN distinct_placements USING (campaign_id)
LEFT JOIN baseline_capacity USING (zone_name)
LEFT JOIN zone_performance USING (zone_name)
GROUP BY campaign_id
