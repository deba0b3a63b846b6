SELECT * FROM offers WHERE CAST(date_add AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
