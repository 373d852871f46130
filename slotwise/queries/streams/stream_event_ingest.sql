-- needs: scoped_events
SELECT dt,
       CASE WHEN event_date IS NULL THEN 'bad_date'
            WHEN year(event_date) IN (2025, 2026) THEN 'accepted'
            ELSE 'date_out_of_range' END AS outcome,
       event_date, count(*) AS event_count, count(*) FILTER (event_type = 'i') AS impressions
FROM scoped_events
GROUP BY ALL
