-- uses: check_results
SELECT *, bool_and(status <> 'FAIL') OVER () AS gate_open FROM check_results WHERE table_name LIKE 'bronze%'
