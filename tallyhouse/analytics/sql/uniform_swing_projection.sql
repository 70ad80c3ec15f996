WITH runners AS (
    SELECT *, sum(votes) OVER (PARTITION BY district_code) AS all_votes
    FROM ${candidacies}
    WHERE election_year = 2024 AND votes > 0
),
leads AS (
    SELECT own.district_code, own.party_normalized, own.all_votes, max(own.votes) - max(rival.votes) AS margin
    FROM runners AS own LEFT JOIN runners AS rival
        ON own.district_code = rival.district_code AND own.party_normalized IS DISTINCT FROM rival.party_normalized
    WHERE own.party_normalized IS NOT NULL
    GROUP BY ALL
)
SELECT
    party_normalized, count(*) AS districts_contested, swing,
    count(*) FILTER (margin IS NULL OR 50 * margin > -swing * all_votes) AS seats,
    seats - count(*) FILTER (margin IS NULL OR margin > 0) AS seat_change
FROM (SELECT *, unnest(range(-5, 6)) AS swing FROM leads)
GROUP BY party_normalized, swing
