-- Ad groups of approved campaigns, once per real advertiser snapshot and settings row.
SELECT *
FROM (
    SELECT * RENAME (id AS campaign_id, created AS campaign_creation, name AS campaign_name,
                     type AS campaign_type)
    FROM campaigns WHERE workflow_status = 'approved'
)
JOIN (
    SELECT id AS advertiser_id, name AS advertiser_name
    FROM advertisers WHERE is_test = 0 AND dt >= '20250101'
) USING (advertiser_id)
JOIN (SELECT id AS adgroup_id, campaign_id FROM adgroups) USING (campaign_id)
LEFT JOIN campaign_settings USING (campaign_id)
