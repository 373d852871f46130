-- needs: campaigns_cleaned
SELECT campaign_id, zone_name, zone_category,
       count(DISTINCT zone_id) AS zone_ids, count(*) AS source_rows
FROM campaigns_cleaned
WHERE zone_name IS NOT NULL
GROUP BY ALL
