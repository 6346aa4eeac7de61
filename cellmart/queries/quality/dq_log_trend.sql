-- uses: check_results
SELECT run_no, check_name, passed, failed, total, pass_rate, status,
    round((pass_rate - lag(pass_rate) OVER runs)::DECIMAL(38, 9), 2)::DOUBLE AS rate_change,
    severity > lag(severity) OVER runs AS worsened
FROM (SELECT *,
          list_position(['silver_network_performance', 'silver_incremental_merge'], table_name) AS run_no,
          list_position(['PASS', 'WARN', 'FAIL'], status) AS severity
      FROM check_results)
WHERE run_no > 0
WINDOW runs AS (PARTITION BY check_name ORDER BY run_no)
