WITH newest AS (SELECT * EXCLUDE (record_id, landed_at) FROM ${stream_latest_results})
SELECT *, 'kept' AS merge_action
FROM districts ANTI JOIN newest USING (election_year, district_code, name)
UNION ALL
SELECT *, 'updated'
FROM newest SEMI JOIN districts USING (election_year, district_code, name)
UNION ALL
SELECT *, 'inserted'
FROM newest ANTI JOIN districts USING (election_year, district_code, name)
