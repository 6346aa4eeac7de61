-- uses: gold_churn_analysis
SELECT
    churn_risk_tier,
    count(*) AS cohort_count,
    sum(total_customers)::BIGINT AS total_customers,
    round(avg(churn_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS actual_churn_rate_pct,
    round(avg(avg_monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS avg_monthly_charges,
    ((2 * sum(total_customers) * sum((avg_monthly_charges * 100)::HUGEINT) + count(*)) // (2 * count(*))) / 100
        AS monthly_revenue_at_risk
FROM gold_churn_analysis
GROUP BY ALL
