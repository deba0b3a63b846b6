CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       OR (json_type($1) = 'VARCHAR' AND regexp_full_match(json_extract_string($1, '$'), '-?\d+(\.\d+)?'))
     THEN CAST(json_extract_string($1, '$') AS DOUBLE)
END
