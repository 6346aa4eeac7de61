-- uses: check_results
SELECT
    coalesce(table_name, 'all') AS table_name,
    count(*) AS checks,
    count(*) FILTER (status = 'PASS') AS pass_count,
    count(*) FILTER (status = 'WARN') AS warn_count,
    count(*) FILTER (status = 'FAIL') AS fail_count,
    coalesce(string_agg(check_name, '; ' ORDER BY check_name) FILTER (status = 'FAIL'), '') AS failed_checks,
    fail_count = 0 AS gate_open
FROM check_results
WHERE table_name IN ('silver_signal_metrics', 'silver_network_performance', 'silver_customer')
GROUP BY ROLLUP (check_results.table_name)
