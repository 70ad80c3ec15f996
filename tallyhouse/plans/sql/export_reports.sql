SELECT 'party_summary' AS output_name, 'view' AS kind, count(*) AS row_count,
    12::BIGINT AS column_count, sum(total_votes)::BIGINT AS vote_total
FROM ${party_summary}
UNION ALL
SELECT 'prefecture_summary', 'view', count(*), 9, sum(total_votes)::BIGINT
FROM ${prefecture_summary}
UNION ALL
SELECT 'party_performance', 'report', count(*), 11, sum(total_votes)::BIGINT
FROM ${party_performance}
UNION ALL
SELECT 'prefecture_shares', 'report', count(*), 10, sum(total_votes)::BIGINT
FROM ${prefecture_shares}
UNION ALL
SELECT 'election_comparison', 'report', count(*), 11, sum(votes_2024)::BIGINT
FROM ${election_comparison}
UNION ALL
SELECT 'closest_contests', 'report', count(*), 12, sum(first_place_votes)::BIGINT
FROM ${closest_contests}
