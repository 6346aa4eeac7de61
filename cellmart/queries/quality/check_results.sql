-- uses: check_counts
SELECT table_name, check_name, column_name, passed, total - passed AS failed, total,
    if(total = 0, 0, round((100 * passed / total)::DECIMAL(38, 9), 2)::DOUBLE) AS pass_rate,
    CASE WHEN passed = total AND (total > 0 OR column_name = '') THEN 'PASS'
         WHEN total > 0 AND 100 * passed >= warn_from * total THEN 'WARN' ELSE 'FAIL' END AS status
FROM (SELECT table_name, outcome[1] AS check_name, outcome[2] AS column_name, outcome[3] AS warn_from,
          outcome[4] AS total, outcome[5] AS passed
      FROM check_counts)
