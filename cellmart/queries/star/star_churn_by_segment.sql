-- uses: versioned_months
SELECT
    internet_service, contract_type, tenure_segment,
    count(*) AS customers,
    count(*) FILTER (churn) AS churned,
    round(avg(monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS avg_monthly_charges,
    round((100 * count(*) FILTER (churn) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS churn_rate_pct
FROM versioned_months
WHERE scd_end_date IS NULL AND year(snapshot_date) BETWEEN 2023 AND 2026
GROUP BY ALL
