SELECT * FROM ${party_summary} WHERE election_year = 2024
