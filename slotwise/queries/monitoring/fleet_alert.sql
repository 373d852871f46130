-- needs: fleet_daily fleet_metrics
SELECT *, coalesce(recent_avg / nullif(fleet_avg, 0), 1) AS trend,
       CASE WHEN trend < 0.85 THEN 'ALERT' WHEN trend < 0.95 THEN 'WARNING' ELSE 'OK' END AS level,
       CASE level WHEN 'ALERT' THEN 'FLEET ALERT: Impressions dropped '
                  WHEN 'WARNING' THEN 'FLEET WARNING: Impressions down ' END
           || round_even((1 - trend) * 100, 0)::BIGINT || '% vs average' AS message
FROM (
    SELECT list_avg(arg_max(total_impression_cnt, event_date, 7)) AS recent_avg,
           (SELECT daily_avg_impressions FROM fleet_metrics) AS fleet_avg
    FROM fleet_daily WHERE event_date <= DATE '2025-05-01'
)
