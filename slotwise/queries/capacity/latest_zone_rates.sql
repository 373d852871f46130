-- Each zone name's rates as a list, latest first.
-- needs: zone_rates
SELECT zone_name, max(event_date) AS last_date,
       list(imp_per_flight ORDER BY event_date DESC, zone_id DESC NULLS LAST) AS rates,
       first(active_campaigns_in_zone ORDER BY event_date DESC, zone_id DESC NULLS LAST)
           AS last_campaigns
FROM zone_rates
WHERE zone_name IS NOT NULL
GROUP BY zone_name HAVING count(*) >= 7
