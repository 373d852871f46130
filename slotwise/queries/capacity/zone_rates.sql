-- needs: zone_daily fleet_daily
SELECT zone_daily.*, active_tails, zone_daily.total_impression_cnt / active_tails AS imp_per_flight
FROM zone_daily JOIN fleet_daily USING (event_date)
WHERE active_tails > 0
