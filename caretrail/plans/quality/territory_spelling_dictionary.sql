WITH RECURSIVE spellings AS (
    SELECT trim(city, blanks) AS spelling, count(*) AS participants,
        translate(lower(spelling), 'áàâãäéèêëíìîïóòôõöúùûüçñ', 'aaaaaeeeeiiiiooooouuuucn') AS fold
    FROM user_fields JOIN cur_participant ON participant_master_id = document_id JOIN settings ON true
    WHERE spelling <> ''
    GROUP BY spelling
), links AS (
    SELECT a.spelling, b.spelling AS other
    FROM spellings AS a JOIN spellings AS b
        ON a.fold = b.fold OR (least(length(a.fold), length(b.fold)) >= 6 AND levenshtein(a.fold, b.fold) = 1)
), reachable AS (
    FROM links
    UNION SELECT reachable.spelling, links.other FROM reachable JOIN links ON links.spelling = reachable.other
)
SELECT own.spelling, own.participants,
    first(member.spelling ORDER BY member.participants DESC, member.spelling) AS canonical_city,
    count(*) AS group_spellings
FROM spellings AS own JOIN reachable USING (spelling) JOIN spellings AS member ON member.spelling = other
GROUP BY ALL
