-- uses: merged_customers
SELECT * EXCLUDE (last_update_id) FROM merged_customers
