WITH uses(link, target, id) AS (
    SELECT 'campaigns.advertiser_id', 'advertiser', advertiser_id FROM campaigns
    UNION ALL SELECT 'campaign_settings.campaign_id', 'campaign', campaign_id FROM campaign_settings
    UNION ALL SELECT 'adgroups.campaign_id', 'campaign', campaign_id FROM adgroups
    UNION ALL SELECT 'ad_events.campaign_id', 'campaign', campaign_id FROM ad_events
    UNION ALL SELECT 'ad_events.zone_id', 'zone', zone_id FROM ad_events
    UNION ALL
    SELECT 'adgroup_include_zones.adgroup_id', 'adgroup', adgroup_id FROM adgroup_include_zones
    UNION ALL SELECT 'adgroup_include_zones.zone_id', 'zone', zone_id FROM adgroup_include_zones
    UNION ALL
    SELECT 'video_group_contents.adgroup_id', 'adgroup', adgroup_id FROM video_group_contents
    UNION ALL
    SELECT 'video_group_contents.video_group_id', 'reel', video_group_id FROM video_group_contents
    UNION ALL
    SELECT 'video_group_include_zones.video_group_id', 'reel', video_group_id
    FROM video_group_include_zones
    UNION ALL
    SELECT 'video_group_include_zones.zone_id', 'zone', zone_id FROM video_group_include_zones
), ids(target, id) AS (
    SELECT 'advertiser', id FROM advertisers
    UNION SELECT 'campaign', id FROM campaigns
    UNION SELECT 'zone', id FROM zones
    UNION SELECT 'adgroup', id FROM adgroups
    UNION SELECT 'reel', id FROM video_groups
), links(link) AS (
    VALUES ('campaigns.advertiser_id'), ('campaign_settings.campaign_id'), ('adgroups.campaign_id'),
           ('ad_events.campaign_id'), ('ad_events.zone_id'),
           ('adgroup_include_zones.adgroup_id'), ('adgroup_include_zones.zone_id'),
           ('video_group_contents.adgroup_id'), ('video_group_contents.video_group_id'),
           ('video_group_include_zones.video_group_id'), ('video_group_include_zones.zone_id')
)
SELECT link,
       count(uses.target) AS total_rows,
       count(uses.target) - count(uses.id) AS null_rows,
       count(uses.id) - count(ids.id) AS orphan_rows,
       count(DISTINCT uses.id) - count(DISTINCT ids.id) AS orphan_ids
FROM links
LEFT JOIN uses USING (link)
LEFT JOIN ids ON ids.target = uses.target AND ids.id = uses.id
GROUP BY link
