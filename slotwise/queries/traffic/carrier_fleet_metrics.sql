-- needs: carrier_daily
SELECT icao_airline,
       avg(total_impression_cnt) AS daily_avg_impressions,
       stddev_samp(total_impression_cnt) AS daily_std_impressions,
       coalesce(sum(total_click_cnt) / nullif(sum(clickable_impression_cnt), 0), 0) AS ctr,
       coalesce(sum(total_complete_cnt) / nullif(sum(total_complete_cnt + total_skip_cnt), 0), 0)
           AS video_completion_rate,
       coalesce(list_avg(arg_max(total_impression_cnt, event_date, 7))
                / nullif(daily_avg_impressions, 0), 1) AS trend_ratio,
       CASE WHEN trend_ratio > 1.05 THEN 'UP' WHEN trend_ratio < 0.95 THEN 'DOWN' ELSE 'STABLE' END
           AS trend,
       sum(total_impression_cnt)::BIGINT AS total_impressions,
       sum(total_click_cnt)::BIGINT AS total_clicks,
       count(*) AS total_days
FROM carrier_daily
GROUP BY icao_airline
