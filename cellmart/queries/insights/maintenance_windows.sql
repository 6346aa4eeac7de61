-- uses: silver_network_performance
WITH stretches AS (
    SELECT
        location, count(*) AS sessions, start_hour::INT AS start_hour,
        count(*) FILTER ((event_hour + 24 - start_hour) % 24 < 4) AS window_sessions,
        count(*) FILTER (event_hour BETWEEN 1 AND 4) AS usual_window_sessions
    FROM (SELECT location, event_hour, unnest(range(24)) AS start_hour FROM silver_network_performance)
    GROUP BY location, start_hour
)
SELECT location, sessions, start_hour, window_sessions, 100 * window_sessions / sessions AS pct_of_sessions,
    usual_window_sessions
FROM stretches
QUALIFY row_number() OVER (PARTITION BY location ORDER BY window_sessions, start_hour) = 1
