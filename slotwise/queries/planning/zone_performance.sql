-- needs: campaign_delivery baseline_capacity
SELECT *, coalesce(daily_actual / nullif(daily_capacity, 0), 0) AS allocation_zpr,
       coalesce(daily_actual / nullif(daily_capacity, 0), 1) AS monitoring_zpr
FROM (
    SELECT zone_name, sum(served_impressions) / 7 AS daily_actual,
           coalesce(max(daily_capacity), 0) AS daily_capacity
    FROM campaign_delivery LEFT JOIN baseline_capacity USING (zone_name)
    WHERE event_date >= DATE '2025-04-24' AND zone_name IS NOT NULL
    GROUP BY zone_name
)
