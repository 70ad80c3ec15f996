SELECT
    election_year, district_code, name, party_normalized, votes,
    count(*) OVER contest AS candidates,
    CASE WHEN votes IS NOT NULL THEN rank() OVER (contest ORDER BY votes DESC NULLS LAST) END AS place,
    max(votes) OVER contest - votes AS votes_behind,
    100 * votes / nullif(sum(votes) OVER contest, 0) AS vote_share_pct
FROM ${candidacies}
WINDOW contest AS (PARTITION BY election_year, district_code)
