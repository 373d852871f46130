-- The daily fleet table of every carrier.
-- needs: described_events
SELECT icao_airline, event_date,
       count(*) FILTER (event_type = 'i') AS total_impression_cnt,
       count(*) FILTER (event_type = 'i' AND NOT is_video) AS non_video_impression_cnt,
       count(*) FILTER (event_type = 'i' AND is_clickable) AS clickable_impression_cnt,
       count(*) FILTER (event_type = 'c') AS total_click_cnt,
       count(*) FILTER (event_type = 'i' AND is_video) AS video_impression_cnt,
       count(*) FILTER (watch_event_type = 'SKIPPED') AS total_skip_cnt,
       count(*) FILTER (watch_event_type = 'COMPLETED') AS total_complete_cnt,
       count(DISTINCT tail_number) AS active_tails
FROM described_events
WHERE dt BETWEEN '20250101' AND '20250501' AND advertiser_is_test = 0
  AND icao_airline IS NOT NULL AND year(event_date) IN (2025, 2026)
GROUP BY ALL
