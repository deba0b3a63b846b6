SELECT arrival_id, missing_columns = '' AS accepted, missing_columns
FROM (
    SELECT arrival_id, concat_ws(',',
        if(title IS NULL, 'title', NULL), if(company IS NULL, 'company', NULL),
        if(category IS NULL, 'category', NULL), if(experience IS NULL, 'experience', NULL),
        if(employment IS NULL, 'employment', NULL), if(operating_mode IS NULL, 'operating_mode', NULL),
        if(source IS NULL, 'source', NULL)) AS missing_columns
    FROM offer_feed
)
