SELECT * FROM offers WHERE experience = 'senior' AND date_add >= DATE '2023-01-01' ORDER BY offer_id LIMIT 20
