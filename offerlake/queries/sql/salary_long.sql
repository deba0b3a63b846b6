SELECT experience, currency, 'B2B' AS contract, avg_b2b_salary AS salary FROM avg_salary
UNION ALL
SELECT experience, currency, 'Permanent', avg_permanent_salary FROM avg_salary
