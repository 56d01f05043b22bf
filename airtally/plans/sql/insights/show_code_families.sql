WITH RECURSIVE links AS (
    SELECT DISTINCT show_key, listed_code FROM clean_lookups WHERE show_key <> '' AND listed_code <> ''
),
neighbours AS (
    SELECT DISTINCT a.show_key, b.show_key AS neighbour FROM links a JOIN links b USING (listed_code)
),
reached (show_key, relative_key) AS (
    SELECT show_key, neighbour FROM neighbours
    UNION
    SELECT r.show_key, n.neighbour FROM reached r JOIN neighbours n ON n.show_key = r.relative_key
),
members AS (
    SELECT show_key, min(relative_key) AS family_key FROM reached GROUP BY ALL
)
SELECT DISTINCT
    show_key,
    family_key,
    count(DISTINCT show_key) OVER (PARTITION BY family_key) AS family_shows,
    count(DISTINCT listed_code) OVER (PARTITION BY family_key) AS family_codes,
    count(*) OVER (PARTITION BY show_key) AS own_codes
FROM members JOIN links USING (show_key)
