SELECT file_path, record_no, contract, as_number(low) AS pay_from, as_number(high) AS pay_to, currency
FROM (
    SELECT *, coalesce(item ->> 'type', '') AS contract, item -> '$.salary.from' AS low,
           item -> '$.salary.to' AS high, item ->> '$.salary.currency' AS currency
    FROM (
        SELECT file_path, record_no, unnest(contracts) AS item, generate_subscripts(contracts, 1) AS place
        FROM dump_elements WHERE reason IS NULL
    )
)
QUALIFY row_number() OVER (PARTITION BY file_path, record_no, contract ORDER BY place DESC) = 1
