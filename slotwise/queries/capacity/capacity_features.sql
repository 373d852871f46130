-- needs: zone_lag_features zone_training_series zone_demand zone_categories
SELECT zone_name, event_date, total_impression_cnt, active_campaigns_in_zone, days_since_last,
       lag_1d, lag_7d, rolling_mean_7d, rolling_mean_30d, rolling_std_7d,
       coalesce(total_planned_daily_demand, 0) AS total_planned_daily_demand,
       coalesce(paid_ratio, 0) AS paid_ratio,
       (isodow(event_date) - 1)::INTEGER AS day_of_week,
       (isodow(event_date) >= 6)::INTEGER AS is_weekend,
       month(event_date)::INTEGER AS month,
       (training_category = 'boarding')::INTEGER AS cat_boarding,
       (training_category = 'fb')::INTEGER AS cat_fb,
       (training_category = 'games')::INTEGER AS cat_games,
       (training_category = 'home')::INTEGER AS cat_home,
       (training_category = 'map')::INTEGER AS cat_map,
       (training_category = 'movies')::INTEGER AS cat_movies,
       (training_category = 'music')::INTEGER AS cat_music,
       (training_category = 'other')::INTEGER AS cat_other,
       (training_category = 'seatback')::INTEGER AS cat_seatback,
       (training_category = 'shopping')::INTEGER AS cat_shopping,
       (training_category = 'tv')::INTEGER AS cat_tv,
       (training_category = 'welcome')::INTEGER AS cat_welcome,
       zone_lag_features.imp_per_flight AS target
FROM zone_lag_features
JOIN zone_training_series USING (zone_name, event_date)
JOIN zone_categories USING (zone_name)
LEFT JOIN zone_demand USING (zone_name, event_date)
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY event_date) > 7
