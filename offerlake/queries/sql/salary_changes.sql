SELECT later.arrival_id, new_pay.contract, earlier.arrival_id AS previous_arrival_id, company,
       later.valid_from AS changed_at, new_pay.currency, old_pay.midpoint AS old_midpoint,
       new_pay.midpoint AS new_midpoint
FROM offer_history later
JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM offer_history) earlier
  USING (title, company, location, category, version_no)
JOIN feed_pay new_pay ON new_pay.arrival_id = later.arrival_id
JOIN feed_pay old_pay ON old_pay.arrival_id = earlier.arrival_id
WHERE new_pay.contract = old_pay.contract AND new_pay.currency = old_pay.currency
  AND new_pay.midpoint <> old_pay.midpoint
