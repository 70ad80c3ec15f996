WITH runners AS (
    SELECT *, max(votes) OVER (PARTITION BY election_year, district_code) AS top_votes
    FROM ${candidacies}
),
in_districts AS (
    SELECT
        election_year, block, coalesce(canonical, party_normalized) AS party_normalized,
        regexp_replace(name, ${white_space}, '', 'g') AS plain_name,
        bool_or(win_smd) AS win_smd,
        max(100 * votes::DOUBLE / top_votes) FILTER (votes > 0) AS loser_ratio
    FROM runners
    JOIN electorates USING (election_year, district_code)
    LEFT JOIN party_aliases ON alias = party_normalized
    GROUP BY ALL
),
entries AS (
    SELECT
        election_year, block, coalesce(canonical, party) AS party_normalized,
        regexp_replace(name, ${white_space}, '', 'g') AS plain_name,
        min(rank) AS rank, bool_or(win_pr IS TRUE) AS reported_win
    FROM pr_candidates LEFT JOIN party_aliases ON alias = party
    GROUP BY ALL
),
in_line AS (
    SELECT
        *,
        election_year IS NOT NULL AND block || party_normalized || plain_name IS NOT NULL AS keyed,
        CASE WHEN keyed AND win_smd IS NOT TRUE THEN row_number() OVER (
            PARTITION BY election_year, block, party_normalized, win_smd IS TRUE, plain_name IS NULL
            ORDER BY rank IS NULL AND reported_win DESC, rank NULLS LAST, loser_ratio DESC NULLS LAST, plain_name
        ) END AS turn
    FROM entries LEFT JOIN in_districts USING (election_year, block, party_normalized, plain_name)
)
SELECT
    election_year, block, party_normalized, plain_name AS name, rank, loser_ratio, turn,
    if(keyed, pr_wins, NULL) AS list_seats, reported_win,
    CASE WHEN win_smd THEN false WHEN rank IS NOT NULL THEN turn <= pr_wins END AS due_win,
    CASE
        WHEN due_win IS NOT NULL THEN if(due_win, 'passed_over', 'not_due')
        WHEN NOT keyed THEN 'no_key'
        WHEN tally.block IS NULL THEN 'no_tally'
        WHEN pr_wins IS NULL THEN 'no_seat_count'
        ELSE 'no_rank'
    END AS problem
FROM in_line LEFT JOIN ${list_tallies} AS tally USING (election_year, block, party_normalized)
WHERE reported_win <> coalesce(due_win, false)
