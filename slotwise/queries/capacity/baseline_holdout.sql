-- needs: capacity_time_split zone_training_series zone_lag_features
SELECT zone_name, event_date, total_impression_cnt,
       rolling_mean_7d AS forecasted_imp_per_flight,
       series.imp_per_flight AS actual_imp_per_flight,
       coalesce(series.imp_per_flight / nullif(rolling_mean_7d, 0), 0) AS zpr
FROM capacity_time_split
JOIN zone_training_series AS series USING (zone_name, event_date)
JOIN zone_lag_features USING (zone_name, event_date)
WHERE split = 'test'
