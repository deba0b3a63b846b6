-- The stored offers and the accepted feed; `origin DESC, origin_id` is their order of arrival.
SELECT 'stored' AS origin, offer_id AS origin_id, offer_id AS kept_id, * EXCLUDE (offer_id) FROM offers
UNION ALL
SELECT 'feed', arrival_id, NULL, * EXCLUDE (arrival_id, batch_id, seen_at) FROM sightings
