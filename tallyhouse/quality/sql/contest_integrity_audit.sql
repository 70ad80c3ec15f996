WITH runners AS (
    SELECT
        *,
        count(*) OVER contest AS candidates,
        (sum(votes) OVER contest)::BIGINT AS total_votes,
        max(votes) OVER contest AS top_votes,
        count(*) FILTER (win_smd) OVER contest AS winners,
        bool_or(votes IS NULL OR votes < 0) OVER contest AS bad_votes
    FROM ${candidacies}
    WINDOW contest AS (PARTITION BY election_year, district_code)
),
findings AS (
    SELECT
        election_year, district_code,
        unnest([
            CASE WHEN winners = 0 THEN 'no_winner' END,
            CASE WHEN winners > 1 THEN 'several_winners' END,
            CASE WHEN win_smd AND votes < top_votes THEN 'winner_not_top' END,
            CASE WHEN win_smd AND win_pr THEN 'both_flags' END,
            CASE WHEN bad_votes THEN 'bad_votes' END,
            CASE WHEN NOT bad_votes AND total_votes > 0
                AND round(abs(vshare - 100 * votes / total_votes), 11) > 0.1 THEN 'share_mismatch' END
        ]) AS problem,
        candidates, total_votes
    FROM runners
)
SELECT DISTINCT * FROM findings WHERE problem IS NOT NULL
