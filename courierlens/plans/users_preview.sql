-- The ten users with the smallest user_id.
SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS rank, u.*
FROM (SELECT DISTINCT * FROM app_users ORDER BY user_id LIMIT 10) u
