-- needs: campaign_pacing campaign_supply
SELECT campaign_id, campaign_name, pacing_ratio, avg_zone_zpr, pacing_ratio * avg_zone_zpr AS pi,
       CASE WHEN pi < 0.5 THEN 'CRITICAL' WHEN pi < 0.8 THEN 'WARNING' WHEN pi < 1 THEN 'WATCH'
            ELSE 'OK' END AS severity
FROM campaign_pacing JOIN campaign_supply USING (campaign_id)
