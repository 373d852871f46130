-- needs: dated_events
SELECT zone_id, zone_name, icao_airline, event_date,
       count(DISTINCT campaign_id) AS active_campaigns_in_zone,
       count(*) FILTER (event_type = 'i') AS total_impression_cnt
FROM dated_events
GROUP BY ALL
