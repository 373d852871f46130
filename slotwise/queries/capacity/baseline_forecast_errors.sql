-- needs: baseline_holdout
WITH errors AS (
    SELECT actual_imp_per_flight AS actual,
           abs(actual_imp_per_flight - forecasted_imp_per_flight) AS miss,
           CASE WHEN actual > 1 THEN miss / actual * 100 END AS miss_pct
    FROM baseline_holdout
)
SELECT count(*) AS test_rows, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2,
       count(miss_pct) AS pct_rows, avg(miss_pct) AS mape, median(miss_pct) AS mdape
FROM errors
