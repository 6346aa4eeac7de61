-- uses: gold_network_kpis, gold_churn_analysis
SELECT * FROM (
  SELECT
    round(avg(avg_download_mbps)::DECIMAL(38, 9), 1)::DOUBLE AS overall_avg_download_mbps,
    round(avg(avg_latency_ms)::DECIMAL(38, 9), 1)::DOUBLE AS overall_avg_latency_ms,
    round(avg(dropped_connection_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_dropped_conn_pct,
    round(avg(avg_network_quality_index)::DECIMAL(38, 9), 2)::DOUBLE AS avg_nqi
  FROM gold_network_kpis
) POSITIONAL JOIN (
  SELECT
    round((100 * sum(churned) / sum(total_customers))::DECIMAL(38, 9), 2)::DOUBLE AS overall_churn_rate_pct,
    round(avg(avg_monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS overall_arpu,
    round(avg(avg_clv)::DECIMAL(38, 9), 2)::DOUBLE AS overall_avg_clv
  FROM gold_churn_analysis
)
