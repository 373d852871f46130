-- needs: zone_training_series
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_name ORDER BY event_date) AS n
    FROM zone_training_series
), pairs AS (
    SELECT own.zone_name, own.event_date, own.imp_per_flight, own.n - earlier.n AS back,
           earlier.event_date AS earlier_date, earlier.imp_per_flight AS rate
    FROM numbered AS own
    LEFT JOIN numbered AS earlier
        ON earlier.zone_name = own.zone_name AND own.n - earlier.n BETWEEN 1 AND 30
)
SELECT zone_name, event_date, imp_per_flight,
       coalesce(event_date - max(earlier_date), 1)::INTEGER AS days_since_last,
       max(rate) FILTER (back = 1) AS lag_1d,
       max(rate) FILTER (back = 7) AS lag_7d,
       avg(rate) FILTER (back <= 7) AS rolling_mean_7d,
       CASE WHEN count(rate) >= 3 THEN avg(rate) END AS rolling_mean_30d,
       coalesce(stddev_samp(rate) FILTER (back <= 7), 0) AS rolling_std_7d
FROM pairs
GROUP BY zone_name, event_date, imp_per_flight
