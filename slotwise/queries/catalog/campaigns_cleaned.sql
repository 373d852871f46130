-- needs: campaign_placements zone_categories
WITH filled AS (
    SELECT * REPLACE (
        lower(revenue_type) AS revenue_type,
        lower(goal_type) AS goal_type,
        coalesce(creative_type, 'image') AS creative_type,
        if(NOT isnan(planned_impression), planned_impression, 0) AS planned_impression,
        if(NOT isnan(flight_impression_capping), flight_impression_capping, 0)
            AS flight_impression_capping)
    FROM campaign_placements
)
SELECT filled.*,
       coalesce(training_category, 'other') AS zone_category,
       (CASE WHEN start_date IS NOT NULL THEN greatest(end_date - start_date, 1) END)::INTEGER
           AS campaign_duration_days,
       planned_impression / campaign_duration_days AS planned_daily_impressions,
       count(DISTINCT zone_name) OVER (PARTITION BY campaign_id) AS zones_per_campaign
FROM filled LEFT JOIN zone_categories USING (zone_name)
WHERE goal_type IS DISTINCT FROM 'conversion'
  AND end_date BETWEEN DATE '2024-01-01' AND DATE '2027-01-01'
