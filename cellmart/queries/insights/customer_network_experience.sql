-- uses: silver_customer, silver_network_performance
WITH homes AS (
    SELECT trim(customer_id, ' ') AS customer_id, location, carrier
    FROM subscriber_homes
    WHERE valid_from <= DATE '2025-05-28'
    QUALIFY row_number() OVER (PARTITION BY trim(customer_id, ' ') ORDER BY valid_from DESC, home_id DESC) = 1
), service AS (
    SELECT location, carrier, 100 * count(*) FILTER (dropped_connection) / count(*) AS drop_rate_pct,
        avg(latency_ms) AS latency_ms, avg(download_mbps) AS download_mbps
    FROM silver_network_performance
    GROUP BY ALL
), graded AS (
    SELECT
        CASE WHEN drop_rate_pct < 2 THEN 'excellent' WHEN drop_rate_pct <= 5 THEN 'acceptable'
             WHEN drop_rate_pct > 5 THEN 'poor' ELSE 'unknown' END AS experience,
        count(*) AS customers, count(*) FILTER (churn) AS churned, 100 * churned / customers AS churn_rate_pct,
        avg(drop_rate_pct) AS avg_drop_rate_pct, avg(latency_ms) AS avg_latency_ms,
        avg(download_mbps) AS avg_download_mbps
    FROM silver_customer LEFT JOIN homes USING (customer_id) LEFT JOIN service USING (location, carrier)
    GROUP BY experience
)
SELECT *,
    churn_rate_pct / (SELECT nullif(churn_rate_pct, 0) FROM graded WHERE experience = 'excellent') AS churn_vs_excellent
FROM graded
