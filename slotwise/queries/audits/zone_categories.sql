WITH names AS (
    SELECT name AS zone_name FROM zones UNION SELECT zone_name FROM ad_events
), screens AS (
    SELECT word, precedence, CASE word WHEN 'movie' THEN 'movies' ELSE word END AS category
    FROM unnest(['home', 'tv', 'movie', 'fb', 'boarding', 'seatback', 'map', 'music', 'games',
                 'shopping', 'welcome']) WITH ORDINALITY AS listed(word, precedence)
)
SELECT zone_name,
       coalesce(arg_min(category, strpos(lower(zone_name), word)), 'other') AS training_category,
       coalesce(arg_min(category, precedence), 'other') AS serving_category,
       training_category <> serving_category AS differs
FROM names LEFT JOIN screens ON contains(lower(zone_name), word)
WHERE zone_name IS NOT NULL
GROUP BY zone_name
