-- needs: described_events
SELECT dt,
       CASE WHEN dt NOT BETWEEN '20250101' AND '20250501' THEN 'outside_period'
            WHEN advertiser_is_test IS DISTINCT FROM 0 THEN 'test_traffic'
            WHEN icao_airline IS DISTINCT FROM 'AAA' THEN 'other_carrier'
            WHEN event_date IS NULL THEN 'bad_date'
            WHEN year(event_date) NOT IN (2025, 2026) THEN 'date_out_of_range'
            WHEN event_timestamp[:8] < dt THEN 'late'
            WHEN event_timestamp[:8] > dt THEN 'ahead'
            ELSE 'on_time' END AS outcome,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'i') AS impressions
FROM described_events
GROUP BY ALL
