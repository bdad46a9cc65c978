WITH @CTES
SELECT customer_id, churned FROM churn_cohort
