-- needs: approved_bookings
WITH booked AS (
    SELECT approved_bookings.*, zone_id
    FROM approved_bookings JOIN adgroup_include_zones USING (adgroup_id)
    WHERE campaign_type IN ('banner', 'interstitial')
    UNION ALL
    SELECT approved_bookings.*, zone_id
    FROM approved_bookings
    JOIN video_group_contents USING (adgroup_id)
    JOIN video_group_include_zones USING (video_group_id)
    WHERE campaign_type = 'video' AND video_group_id IN (SELECT id FROM video_groups)
)
SELECT campaign_id, campaign_creation, campaign_name, start_date, end_date, airline_id,
       revenue_type, goal_type, creative_type, campaign_type, planned_impression,
       flight_impression_capping, zone_id, zones.name AS zone_name, zones.path AS zone_path,
       zones.type AS zone_type, zones.created::DATE AS zone_created_date,
       zones.status AS zone_status, advertiser_id, advertiser_name
FROM booked JOIN zones ON zones.id = booked.zone_id
