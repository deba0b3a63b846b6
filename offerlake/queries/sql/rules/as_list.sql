CASE WHEN json_valid($1) THEN CASE WHEN json_type($1) = 'ARRAY' THEN json_extract($1, '$[*]') END END
