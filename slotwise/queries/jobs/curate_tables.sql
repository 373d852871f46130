-- needs: campaigns_cleaned zone_daily campaign_delivery fleet_daily fleet_metrics completed_labeled
SELECT table_name, row_count, campaigns, impressions::BIGINT AS impressions, first_date, last_date
FROM (
    SELECT 'campaign_delivery' AS table_name, count(*) AS row_count,
           count(DISTINCT campaign_id) AS campaigns,
           coalesce(sum(served_impressions), 0) AS impressions,
           min(event_date) AS first_date, max(event_date) AS last_date
    FROM campaign_delivery
    UNION ALL
    SELECT 'campaigns_cleaned', count(*), count(DISTINCT campaign_id), NULL, NULL, NULL
    FROM campaigns_cleaned
    UNION ALL
    SELECT 'zone_daily', count(*), NULL, coalesce(sum(total_impression_cnt), 0),
           min(event_date), max(event_date)
    FROM zone_daily
    UNION ALL
    SELECT 'fleet_daily', count(*), NULL, coalesce(sum(total_impression_cnt), 0),
           min(event_date), max(event_date)
    FROM fleet_daily
    UNION ALL
    SELECT 'fleet_metrics', count(*), NULL, sum(total_impressions), NULL, NULL FROM fleet_metrics
    UNION ALL
    SELECT 'completed_labeled', count(*), count(DISTINCT campaign_id),
           coalesce(sum(total_served_impressions), 0), NULL, NULL
    FROM completed_labeled
)
