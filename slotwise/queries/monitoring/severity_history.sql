-- Each campaign's performance index on every past day, from the uploads known by then.
-- needs: dated_events pacing_history distinct_placements
WITH days AS (
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '2025-01-01', DATE '2025-05-01', INTERVAL 1 DAY) AS calendar(day)
), known AS (
    SELECT as_of, event_date, zone_id, zone_name, tail_number, event_type
    FROM days JOIN dated_events ON dt <= strftime(as_of, '%Y%m%d')
), fleet AS (
    SELECT as_of, event_date, count(DISTINCT tail_number) AS tails FROM known GROUP BY ALL
), flights AS (
    SELECT as_of, list_avg(arg_max(tails, event_date, 7)) AS recent_flights
    FROM fleet WHERE event_date <= as_of GROUP BY as_of
), zone_days AS (
    SELECT as_of, event_date, zone_id, zone_name, count(*) FILTER (event_type = 'i') AS impressions
    FROM known GROUP BY ALL
), performance AS (
    SELECT as_of, zone_name, sum(impressions) FILTER (event_date >= as_of - 7) / 7 AS actual,
           list(impressions / tails ORDER BY event_date DESC, zone_id DESC NULLS LAST)
               FILTER (tails > 0) AS rates,
           CASE WHEN len(rates) >= 7 THEN list_avg(rates[:7]) * max(recent_flights) END AS capacity
    FROM zone_days JOIN fleet USING (as_of, event_date) LEFT JOIN flights USING (as_of)
    GROUP BY as_of, zone_name
)
SELECT campaign_id, as_of, pacing_ratio * avg(coalesce(actual / nullif(capacity, 0), 1)) AS pi
FROM pacing_history
LEFT JOIN distinct_placements USING (campaign_id)
LEFT JOIN performance USING (as_of, zone_name)
GROUP BY campaign_id, as_of, pacing_ratio
