-- needs: latest_zone_rates distinct_campaigns distinct_placements campaign_daily zone_categories
WITH booked AS (
    SELECT zone_name, count(*) AS campaigns,
           sum(greatest(planned_impression - coalesce(served, 0), 0)
               / greatest(end_date - DATE '2025-05-02', 1)) AS demand,
           avg((revenue_type = 'paid')::INTEGER) AS paid
    FROM distinct_campaigns
    JOIN distinct_placements USING (campaign_id)
    LEFT JOIN (
        SELECT campaign_id, sum(served_impressions) AS served FROM campaign_daily GROUP BY ALL
    ) USING (campaign_id)
    WHERE DATE '2025-05-02' BETWEEN start_date AND end_date
    GROUP BY zone_name
)
SELECT zone_name, coalesce(campaigns, last_campaigns) AS active_campaigns_in_zone,
       (DATE '2025-05-02' - last_date)::INTEGER AS days_since_last,
       rates[1] AS lag_1d, rates[7] AS lag_7d,
       list_avg(rates[:7]) AS rolling_mean_7d, list_avg(rates[:30]) AS rolling_mean_30d,
       list_stddev_samp(rates[:7]) AS rolling_std_7d,
       coalesce(demand, 0) AS total_planned_daily_demand, coalesce(paid, 0) AS paid_ratio,
       4 AS day_of_week, 0 AS is_weekend, 5 AS month, serving_category AS zone_category
FROM latest_zone_rates JOIN zone_categories USING (zone_name) LEFT JOIN booked USING (zone_name)
