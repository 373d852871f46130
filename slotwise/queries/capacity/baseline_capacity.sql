-- needs: latest_zone_rates fleet_daily
SELECT *, predicted_imp_per_flight * recent_flights AS daily_capacity
FROM (
    SELECT zone_name, list_avg(rates[:7]) AS predicted_imp_per_flight,
           (SELECT coalesce(list_avg(arg_max(active_tails, event_date, 7)), 0)
            FROM fleet_daily WHERE event_date < DATE '2025-05-02') AS recent_flights
    FROM latest_zone_rates
)
