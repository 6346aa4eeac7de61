-- uses: dash_net_latency_series, dash_net_throughput, dash_net_drops, dash_net_health_top20, dash_net_peak_hour, dash_net_carriers, dash_net_vonr, kpi_network_summary, dash_sig_scatter, dash_sig_distribution, dash_sig_over_time, dash_sig_throughput_by_category, dash_sig_instruments, kpi_signal_summary, dash_cust_contract, dash_cust_revenue_band, dash_cust_clv, dash_cust_internet, dash_cust_risk_tier, dash_cust_revenue_at_risk, kpi_customer_summary
SELECT 'network' AS dashboard, 'dash_net_latency_series' AS data_set, count(*) AS row_count FROM dash_net_latency_series
UNION ALL SELECT 'network', 'dash_net_throughput', count(*) FROM dash_net_throughput
UNION ALL SELECT 'network', 'dash_net_drops', count(*) FROM dash_net_drops
UNION ALL SELECT 'network', 'dash_net_health_top20', count(*) FROM dash_net_health_top20
UNION ALL SELECT 'network', 'dash_net_peak_hour', count(*) FROM dash_net_peak_hour
UNION ALL SELECT 'network', 'dash_net_carriers', count(*) FROM dash_net_carriers
UNION ALL SELECT 'network', 'dash_net_vonr', count(*) FROM dash_net_vonr
UNION ALL SELECT 'network', 'kpi_network_summary', count(*) FROM kpi_network_summary
UNION ALL SELECT 'signal', 'dash_sig_scatter', count(*) FROM dash_sig_scatter
UNION ALL SELECT 'signal', 'dash_sig_distribution', count(*) FROM dash_sig_distribution
UNION ALL SELECT 'signal', 'dash_sig_over_time', count(*) FROM dash_sig_over_time
UNION ALL SELECT 'signal', 'dash_sig_throughput_by_category', count(*) FROM dash_sig_throughput_by_category
UNION ALL SELECT 'signal', 'dash_sig_instruments', count(*) FROM dash_sig_instruments
UNION ALL SELECT 'signal', 'kpi_signal_summary', count(*) FROM kpi_signal_summary
UNION ALL SELECT 'customer', 'dash_cust_contract', count(*) FROM dash_cust_contract
UNION ALL SELECT 'customer', 'dash_cust_revenue_band', count(*) FROM dash_cust_revenue_band
UNION ALL SELECT 'customer', 'dash_cust_clv', count(*) FROM dash_cust_clv
UNION ALL SELECT 'customer', 'dash_cust_internet', count(*) FROM dash_cust_internet
UNION ALL SELECT 'customer', 'dash_cust_risk_tier', count(*) FROM dash_cust_risk_tier
UNION ALL SELECT 'customer', 'dash_cust_revenue_at_risk', count(*) FROM dash_cust_revenue_at_risk
UNION ALL SELECT 'customer', 'kpi_customer_summary', count(*) FROM kpi_customer_summary
