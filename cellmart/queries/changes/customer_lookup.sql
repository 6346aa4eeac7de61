-- uses: merged_customers
SELECT customer_id, contract_type, monthly_charges, churn
FROM merged_customers
WHERE customer_id IN (
    SELECT customer_id FROM subscriber_updates WHERE batch_no = (SELECT max(batch_no) FROM subscriber_updates))
