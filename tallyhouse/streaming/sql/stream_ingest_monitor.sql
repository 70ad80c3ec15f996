SELECT
    to_timestamp(floor(epoch(received.landed_at) / 3600) * 3600) AS hour_start,
    count(*) AS records,
    count(*) - count(loaded.record_id) AS rejected,
    count(loaded.record_id) - count(loaded.prefecture_code) AS without_prefecture_code,
    count(loaded.record_id) - count(loaded.district_code) AS without_district_code,
    count(loaded.record_id) - count(loaded.party_normalized) AS without_party,
    count(loaded.record_id) - count(loaded.votes) AS without_votes
FROM raw_candidates AS received
LEFT JOIN ${conform_candidates} AS loaded ON loaded.record_id = received.record_id
GROUP BY ALL
