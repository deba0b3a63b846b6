-- Every skill of the stored offers.
SELECT offer_id, s.key AS technology, TRY_CAST(trunc(as_number(s.value)) AS INT) AS skill_level
FROM stored_offers, json_each(as_object(tech_stack)) s
