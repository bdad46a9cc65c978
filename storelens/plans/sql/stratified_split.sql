WITH @CTES
SELECT customer_id, churned, split FROM churn_split
