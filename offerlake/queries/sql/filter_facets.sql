SELECT * FROM offers
WHERE category IN ('java', 'javascript', 'python', 'data', 'devops', 'testing')
  AND location IN ('velmarów', 'ostrzelin', 'żarnowik')
  AND position IN ('developer', 'specialist', 'team lead')
  AND experience IN ('mid', 'senior')
  AND operating_mode IN ('remote', 'hybrid')
