-- needs: distinct_campaigns dated_events
WITH days AS (
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '2025-01-01', DATE '2025-05-01', INTERVAL 1 DAY) AS calendar(day)
), uploads AS (
    SELECT campaign_id, dt, count(*) AS impressions
    FROM dated_events WHERE event_type = 'i' GROUP BY ALL
), paced AS (
    SELECT run.campaign_id, as_of, coalesce(sum(impressions), 0)::BIGINT AS delivered,
           delivered / (planned_impression * ((as_of - start_date) / campaign_duration_days))
               AS pacing_ratio,
           CASE WHEN pacing_ratio > 1.1 THEN 'Over-Pacing'
                WHEN pacing_ratio < 0.9 THEN 'Under-Pacing' ELSE 'On-Track' END AS status
    FROM distinct_campaigns AS run
    JOIN days ON start_date < as_of AND as_of <= end_date
    LEFT JOIN uploads ON uploads.campaign_id = run.campaign_id AND dt <= strftime(as_of, '%Y%m%d')
    WHERE planned_impression > 0
    GROUP BY run.campaign_id, as_of, planned_impression, start_date, campaign_duration_days
), spells AS (
    SELECT *, as_of - (row_number() OVER (PARTITION BY campaign_id, status ORDER BY as_of))::INTEGER
                  AS spell
    FROM paced
)
SELECT * EXCLUDE (spell),
       (row_number() OVER (PARTITION BY campaign_id, status, spell ORDER BY as_of))::INTEGER
           AS days_in_status
FROM spells
