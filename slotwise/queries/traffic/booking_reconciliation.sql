-- needs: campaign_delivery distinct_campaigns distinct_placements
WITH delivered AS (
    SELECT campaign_id, zone_name, sum(served_impressions) AS served,
           sum(served_impressions) FILTER (event_date < start_date) AS early,
           sum(served_impressions) FILTER (event_date > end_date) AS overrun
    FROM campaign_delivery JOIN distinct_campaigns USING (campaign_id)
    WHERE zone_name IS NOT NULL
    GROUP BY campaign_id, zone_name HAVING served > 0
)
SELECT campaign_id, zone_name,
       coalesce(served, 0)::BIGINT AS served_impressions,
       coalesce(early, 0)::BIGINT AS early_impressions,
       coalesce(overrun, 0)::BIGINT AS overrun_impressions,
       CASE WHEN source_rows IS NULL THEN 'unbooked' WHEN served IS NULL THEN 'idle'
            ELSE 'delivered' END AS status
FROM distinct_placements FULL JOIN delivered USING (campaign_id, zone_name)
