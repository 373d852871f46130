-- needs: zone_training_series
WITH learnable AS (
    SELECT zone_name, event_date FROM zone_training_series
    QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY event_date) > 7
), cut AS (
    SELECT event_date AS split_date FROM (SELECT DISTINCT event_date FROM learnable)
    QUALIFY row_number() OVER (ORDER BY event_date) - 1 = count(*) OVER () * 4 // 5
)
SELECT *, CASE WHEN event_date < split_date THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, (SELECT split_date FROM cut) AS split_date FROM learnable)
