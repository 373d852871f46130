-- needs: dated_events distinct_campaigns
WITH per_flight AS (
    SELECT campaign_id, count(*) AS shown
    FROM dated_events WHERE event_type = 'i' AND tail_number IS NOT NULL
    GROUP BY campaign_id, tail_number, event_date
), capped AS (
    SELECT campaign_id, flight_impression_capping AS flight_cap
    FROM distinct_campaigns WHERE flight_impression_capping > 0
)
SELECT campaign_id, flight_cap, count(shown) AS flights, coalesce(max(shown), 0) AS max_per_flight,
       count(*) FILTER (shown > flight_cap) AS flights_over_cap,
       coalesce(sum(shown - flight_cap) FILTER (shown > flight_cap), 0) AS excess_impressions
FROM capped LEFT JOIN per_flight USING (campaign_id)
GROUP BY campaign_id, flight_cap
