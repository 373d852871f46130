-- needs: lifecycle_snapshots distinct_campaigns snapshot_per_flight snapshot_zpr
SELECT campaign_id, snapshot_frac,
       least(delivered / (planned_impression * snapshot_frac), 10) AS pacing_ratio,
       snapshot_frac AS fraction_elapsed, zones_per_campaign, planned_daily_impressions,
       impressions_per_flight,
       least(greatest(planned_impression - delivered, 0) / remaining_days
             / greatest(delivered / days_elapsed, 1), 20) AS needed_vs_runway,
       coalesce(avg_zone_zpr, median(avg_zone_zpr) OVER (), 1) AS avg_zone_zpr,
       CASE goal_type WHEN 'consideration' THEN 1 ELSE 0 END AS goal_type,
       CASE revenue_type WHEN 'paid' THEN 2 WHEN 'partner' THEN 1 ELSE 0 END AS revenue_type,
       target, target_raw
FROM lifecycle_snapshots
JOIN distinct_campaigns USING (campaign_id)
JOIN snapshot_per_flight USING (campaign_id, snapshot_frac)
JOIN snapshot_zpr USING (campaign_id, snapshot_frac)
