-- needs: allocation_edges
SELECT *, sum(allocated_impressions) OVER (PARTITION BY campaign_id) AS total_allocated,
       coalesce(allocated_impressions / nullif(total_allocated, 0), 0) AS allocation_weight
FROM (
    SELECT campaign_id, zone_name,
           round_even(zone_capacity / count(*) OVER (PARTITION BY zone_name) * 100, 0) / 100
               AS allocated_impressions,
           round_even(zone_zpr * 10000, 0) / 10000 AS zone_zpr,
           round_even(zone_capacity * 100, 0) / 100 AS zone_capacity
    FROM allocation_edges
)
