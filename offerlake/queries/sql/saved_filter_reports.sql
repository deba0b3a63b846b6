SELECT TRY_CAST(selection AS BIGINT) AS filter_id, * EXCLUDE (selection) FROM chart_values WHERE filter_id IS NOT NULL
