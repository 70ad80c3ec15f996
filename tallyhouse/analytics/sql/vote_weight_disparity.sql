WITH prefectures AS (
    SELECT
        election_year, split_part(district_code, '-', 1) AS prefecture_code, count(*) AS seats,
        sum(registered_voters)::BIGINT AS registered_voters, avg(registered_voters) AS voters_per_seat
    FROM electorates SEMI JOIN districts USING (election_year, district_code)
    WHERE registered_voters > 0
    GROUP BY ALL
),
nation AS (
    SELECT election_year, min(voters_per_seat) AS fewest, sum(registered_voters) / sum(seats) AS quota
    FROM prefectures
    GROUP BY election_year
)
SELECT prefectures.*, voters_per_seat / fewest AS disparity, registered_voters / quota AS fair_seats
FROM prefectures JOIN nation USING (election_year)
