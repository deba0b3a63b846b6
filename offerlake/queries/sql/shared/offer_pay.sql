-- The priced B2B and permanent entries of the stored offers.
SELECT offer_id, category, experience, date_add, contract, pay_from, pay_to, upper(currency) AS currency,
       midpoint_of(e) AS midpoint
FROM offer_entries e JOIN offers USING (offer_id)
WHERE contract IN ('b2b', 'permanent') AND pay_from IS NOT NULL AND pay_to IS NOT NULL AND currency IS NOT NULL
