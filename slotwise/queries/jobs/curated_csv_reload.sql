-- CSV cannot tell empty text from null; nothing else changes.
-- needs: campaigns_cleaned
SELECT * REPLACE (
    nullif(campaign_name, '') AS campaign_name, nullif(revenue_type, '') AS revenue_type,
    nullif(goal_type, '') AS goal_type, nullif(creative_type, '') AS creative_type,
    nullif(zone_name, '') AS zone_name, nullif(zone_path, '') AS zone_path,
    nullif(zone_type, '') AS zone_type, nullif(zone_status, '') AS zone_status,
    nullif(advertiser_name, '') AS advertiser_name)
FROM campaigns_cleaned
