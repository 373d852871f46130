-- needs: dated_events
SELECT *, (sum(served_impressions) OVER (PARTITION BY campaign_id ORDER BY event_date))::BIGINT
              AS cumulative_served
FROM (
    SELECT campaign_id, event_date, count(*) FILTER (event_type = 'i') AS served_impressions
    FROM dated_events WHERE campaign_id IS NOT NULL GROUP BY ALL
)
