-- needs: distinct_placements priority_scores zone_performance baseline_capacity
SELECT campaign_id, zone_name, priority_score, coalesce(allocation_zpr, 1) AS zone_zpr,
       priority_score * greatest(zone_zpr, 0.01) AS weight,
       coalesce(baseline_capacity.daily_capacity, 0) AS zone_capacity,
       planned_daily_impressions AS planned_daily
FROM distinct_placements
JOIN priority_scores USING (campaign_id)
LEFT JOIN zone_performance USING (zone_name)
LEFT JOIN baseline_capacity USING (zone_name)
