-- The caller supplies a plan's stored tables as the steps allocations and zone_forecasts.
WITH actual AS (
    SELECT campaign_id, zone_name, count(*) AS served
    FROM ad_events
    WHERE dt BETWEEN '20250101' AND '20250503' AND advertiser_is_test = 0 AND icao_airline = 'AAA'
      AND event_type = 'i' AND starts_with(event_timestamp, '20250502')
    GROUP BY campaign_id, zone_name
), pairs AS (
    SELECT campaign_id, zone_name, allocated_impressions IS NOT NULL AS in_plan,
           coalesce(allocated_impressions, 0) AS allocated,
           coalesce(served, 0) AS served_impressions,
           sum(coalesce(served, 0)) OVER (PARTITION BY zone_name)::BIGINT AS zone_impressions,
           sum(allocated_impressions) OVER (PARTITION BY zone_name) AS zone_allocated
    FROM allocations FULL JOIN actual USING (campaign_id, zone_name)
)
SELECT campaign_id, zone_name, in_plan, allocated AS allocated_impressions,
       coalesce(daily_capacity, 0) AS forecast_capacity, served_impressions, zone_impressions,
       CASE WHEN zone_allocated > 0 THEN allocated * least(zone_impressions / zone_allocated, 1)
            ELSE 0 END AS deliverable_impressions,
       least(allocated, served_impressions) AS fulfilled_impressions
FROM pairs LEFT JOIN zone_forecasts USING (zone_name)
WHERE campaign_id IS NOT NULL AND zone_name IS NOT NULL
