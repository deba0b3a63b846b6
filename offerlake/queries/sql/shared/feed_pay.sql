-- The priced entries of the feed, of any contract.
SELECT arrival_id, contract, currency, midpoint_of(e) AS midpoint
FROM (
    SELECT arrival_id, j.key AS contract, j.value -> 'from' AS low, j.value -> 'to' AS high,
           as_number(low) AS pay_from, as_number(high) AS pay_to, upper(j.value ->> 'currency') AS currency
    FROM offer_feed, json_each(as_object(salary)) j
) e
WHERE pay_from IS NOT NULL AND pay_to IS NOT NULL AND currency IS NOT NULL
