-- uses: gold_churn_analysis
SELECT
    sum(total_customers)::BIGINT AS total_customers,
    sum(churned)::BIGINT AS total_churned,
    round((100 * sum(churned) / sum(total_customers))::DECIMAL(38, 9), 2)::DOUBLE AS overall_churn_rate_pct,
    round((100 - 100 * sum(churned) / sum(total_customers))::DECIMAL(38, 9), 2)::DOUBLE AS retention_rate_pct,
    round(avg(avg_monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS fleet_arpu,
    round(avg(avg_clv)::DECIMAL(38, 9), 2)::DOUBLE AS fleet_avg_clv,
    sum(total_customers * (avg_monthly_charges * 100)::HUGEINT) / 100 AS total_monthly_revenue
FROM gold_churn_analysis
