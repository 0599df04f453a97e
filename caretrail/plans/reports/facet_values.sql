WITH lists (facet, parent, value) AS (
    SELECT 'CITY', NULL, ubs_city FROM participant_profiles
    UNION SELECT 'UNIT', ubs_city, ubs_name FROM participant_profiles
    UNION SELECT 'PARTICIPANT', NULL, user_id FROM participant_profiles
    UNION SELECT 'GENDER', NULL, genero FROM web_roster
)
SELECT *, row_number() OVER (PARTITION BY facet, parent ORDER BY value) AS sort_order FROM lists
