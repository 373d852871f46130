-- needs: lifecycle_snapshots campaign_delivery baseline_holdout
SELECT cut.campaign_id, snapshot_frac, snapshot_date,
       count(zpr) AS zpr_rows, avg(zpr) AS avg_zone_zpr
FROM lifecycle_snapshots AS cut
LEFT JOIN (
    SELECT * FROM (SELECT DISTINCT campaign_id, zone_name FROM campaign_delivery)
    JOIN baseline_holdout USING (zone_name)
) AS seen ON seen.campaign_id = cut.campaign_id AND event_date <= snapshot_date
GROUP BY ALL
