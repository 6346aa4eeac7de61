-- uses: merged_customers
SELECT customer_id, gender, tenure_months, contract_type, monthly_charges, churn, last_update_id FROM merged_customers
