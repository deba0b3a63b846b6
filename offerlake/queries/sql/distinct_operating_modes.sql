SELECT DISTINCT operating_mode FROM stored_offers WHERE operating_mode IS NOT NULL ORDER BY 1
