SELECT file_path, record_no, title, company_name AS company, coalesce(lower(city), '') AS location,
       coalesce(lower(marker_icon), '') AS category, date_add, coalesce(entries, []) AS salary,
       coalesce(lower(experience_level), '') AS experience, employment,
       coalesce(lower(workplace_type), '') AS operating_mode, coalesce(skills, []) AS tech_stack,
       concat('https://jobs.example.com/job-offer/', id) AS link, 'jobs.example.com' AS source
FROM read_offer_dumps
JOIN normalize_published_at USING (file_path, record_no)
JOIN employment_list USING (file_path, record_no)
LEFT JOIN (
    SELECT file_path, record_no, list(struct_pack(contract, pay_from, pay_to, currency) ORDER BY contract) AS entries
    FROM salary_by_contract GROUP BY ALL
) USING (file_path, record_no)
LEFT JOIN (
    SELECT file_path, record_no, list(struct_pack(technology, skill_level) ORDER BY technology) AS skills
    FROM skills_map GROUP BY ALL
) USING (file_path, record_no)
