-- needs: zone_rates
SELECT *, total_impression_cnt / active_tails AS imp_per_flight
FROM (
    SELECT zone_name, event_date, count(*) AS merged_rows,
           sum(active_campaigns_in_zone)::BIGINT AS active_campaigns_in_zone,
           sum(total_impression_cnt)::BIGINT AS total_impression_cnt,
           sum(active_tails)::BIGINT AS active_tails
    FROM zone_rates
    WHERE zone_name IN (
        SELECT zone_name FROM zone_rates GROUP BY zone_name HAVING count(DISTINCT event_date) >= 30)
    GROUP BY zone_name, event_date
)
