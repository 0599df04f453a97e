-- Enrolled participants with their outcome, and the two inputs of the simplest useful model.
SELECT
    participant_master_id, if(sha256(participant_master_id)[1] IN ('0', '1', '2', '3'), 'TEST', 'TRAIN') AS split,
    bool_or(journey_status = 'INACTIVE') AS abandoned,
    CASE WHEN phq_score IS NOT NULL THEN least(greatest(phq_score, 0), 27) END AS phq,
    lower(payload ->> '$.whatsapp.authorizedNotifications') IS NOT DISTINCT FROM 'true' AS reachable
FROM facts_with_unit
JOIN (FROM user_fields JOIN lookup_in_array USING (document_id)) ON document_id = participant_master_id
GROUP BY ALL
