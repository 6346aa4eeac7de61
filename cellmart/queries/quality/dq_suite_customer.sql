-- uses: check_results
SELECT * FROM check_results WHERE table_name = 'silver_customer'
