-- Every salary entry of the stored offers.
SELECT offer_id, contract, as_number(low) AS pay_from, as_number(high) AS pay_to, currency
FROM (
    SELECT offer_id, e.key AS contract, e.value -> 'from' AS low, e.value -> 'to' AS high,
           e.value ->> 'currency' AS currency
    FROM stored_offers, json_each(as_object(salary)) e
)
