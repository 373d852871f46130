-- needs: lifecycle_snapshots campaign_daily fleet_daily
SELECT cut.campaign_id, snapshot_frac, snapshot_date,
       coalesce(sum(served_impressions), 0)::BIGINT AS served,
       coalesce(sum(active_tails), 0)::BIGINT AS flights,
       coalesce(served / nullif(flights, 0), 0) AS impressions_per_flight
FROM lifecycle_snapshots AS cut
LEFT JOIN (SELECT * FROM campaign_daily JOIN fleet_daily USING (event_date)) AS days
    ON days.campaign_id = cut.campaign_id AND event_date <= snapshot_date
GROUP BY cut.campaign_id, snapshot_frac, snapshot_date
