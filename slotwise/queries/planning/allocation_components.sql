-- needs: allocation_edges
WITH RECURSIVE live AS (
    SELECT * FROM allocation_edges WHERE zone_capacity > 0 AND planned_daily > 0
), spokes AS (
    SELECT DISTINCT campaign_id, min(campaign_id) OVER (PARTITION BY zone_name) AS hub FROM live
), neighbours(here, there) AS (
    SELECT campaign_id, hub FROM spokes UNION SELECT hub, campaign_id FROM spokes
), reached(campaign_id, origin) AS (
    SELECT campaign_id, campaign_id FROM spokes WHERE campaign_id = hub
    UNION
    SELECT there, origin FROM reached JOIN neighbours ON here = campaign_id WHERE there > origin
), members AS (
    SELECT campaign_id, min(origin) AS component_id FROM reached GROUP BY campaign_id
), demand AS (
    SELECT component_id, count(*) AS component_campaigns, sum(planned_daily) AS component_demand
    FROM (SELECT DISTINCT component_id, campaign_id, planned_daily
          FROM live JOIN members USING (campaign_id))
    GROUP BY component_id
), capacity AS (
    SELECT component_id, count(*) AS component_zones, sum(zone_capacity) AS component_capacity
    FROM (SELECT DISTINCT component_id, zone_name, zone_capacity
          FROM live JOIN members USING (campaign_id))
    GROUP BY component_id
)
SELECT campaign_id, component_id, component_campaigns, component_zones, component_demand,
       component_capacity
FROM members JOIN demand USING (component_id) JOIN capacity USING (component_id)
