WITH journeys AS (FROM facts_with_unit WHERE journey_status <> 'UNKNOWN' AND last_session_number >= 0),
stops AS (
    SELECT journey_type, session_number, count(*) AS at_risk,
        count(*) FILTER (last_session_number = session_number AND journey_status = 'INACTIVE') AS abandoned,
        count(*) FILTER (last_session_number = session_number AND journey_status = 'ACTIVE') AS still_enabled
    FROM (SELECT DISTINCT journey_type, last_session_number AS session_number FROM journeys)
        JOIN journeys USING (journey_type)
    WHERE last_session_number >= session_number
    GROUP BY ALL
)
SELECT *, product(1 - abandoned / at_risk) OVER (PARTITION BY journey_type ORDER BY session_number) AS retention
    FROM stops
