-- needs: dated_events
SELECT zone_id, zone_name, icao_airline, event_date,
       count(DISTINCT campaign_id) AS active_campaigns_in_zone,
       count(*) FILTER (event_type = 'i') AS total_impression_cnt,
       CASE WHEN bool_or(known) THEN count(DISTINCT campaign_id) FILTER (known) END
           AS previous_campaigns,
       CASE WHEN bool_or(known) THEN count(*) FILTER (known AND event_type = 'i') END
           AS previous_impressions,
       CASE WHEN previous_campaigns IS NULL THEN 'inserted'
            WHEN previous_campaigns = active_campaigns_in_zone
                 AND previous_impressions = total_impression_cnt THEN 'unchanged'
            ELSE 'updated' END AS change
FROM (SELECT *, dt <= '20250424' AS known FROM dated_events)
GROUP BY zone_id, zone_name, icao_airline, event_date
