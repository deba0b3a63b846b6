SELECT o.* REPLACE (
    CASE WHEN as_object(salary) IS NOT NULL THEN coalesce(entries, []) END AS salary,
    CASE WHEN as_object(tech_stack) IS NOT NULL THEN coalesce(skills, []) END AS tech_stack)
FROM offers o
LEFT JOIN (
    SELECT offer_id, list(struct_pack(contract, pay_from, pay_to, currency) ORDER BY contract) AS entries
    FROM offer_entries GROUP BY ALL
) USING (offer_id)
LEFT JOIN (
    SELECT offer_id, list(struct_pack(technology, skill_level) ORDER BY technology) AS skills
    FROM offer_skills GROUP BY ALL
) USING (offer_id)
