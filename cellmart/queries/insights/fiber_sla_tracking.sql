-- uses: silver_customer, silver_network_performance
WITH tracked AS (
    SELECT customer_id FROM silver_customer WHERE NOT churn AND internet_service = 'Fiber optic'
), service_days AS (
    SELECT event_date::DATE AS day, location, carrier, 100 * count(*) FILTER (dropped_connection) > 5 * count(*) AS breached
    FROM silver_network_performance
    WHERE event_date <= '2025-05-28'
    GROUP BY ALL
    HAVING count(*) >= 5
), daily_homes AS (
    SELECT t.customer_id, day, location, carrier
    FROM tracked t
    JOIN subscriber_homes h ON trim(h.customer_id, ' ') = t.customer_id
    JOIN (SELECT DISTINCT day FROM service_days) ON valid_from <= day
    QUALIFY row_number() OVER (PARTITION BY t.customer_id, day ORDER BY valid_from DESC, home_id DESC) = 1
), measured AS (
    SELECT *, day - row_number() OVER (PARTITION BY customer_id, breached ORDER BY day)::INT AS streak
    FROM daily_homes JOIN service_days USING (day, location, carrier)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, breached, streak) AS run FROM measured
)
SELECT customer_id, count(day) AS measured_days, count(*) FILTER (breached) AS breached_days,
    100 * (measured_days - breached_days) / nullif(measured_days, 0) AS compliance_pct,
    coalesce(max(run) FILTER (breached), 0) AS longest_breach_days, coalesce(arg_max(breached, day), false) AS alert
FROM tracked LEFT JOIN runs USING (customer_id)
GROUP BY customer_id
