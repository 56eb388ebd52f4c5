WITH RECURSIVE
links AS (
    SELECT a.id AS one, b.id AS other FROM cafe_rows a JOIN cafe_rows b USING (map_url)
    WHERE trim(map_url, ' ') <> ''
    UNION
    SELECT a.id, b.id FROM cafe_rows a JOIN cafe_rows b
        ON lower(a.name) = lower(b.name) AND lower(a.location) = lower(b.location)
    WHERE a.name <> '' AND a.location <> ''
),
reach AS (
    SELECT id AS cafe_id, id AS reached FROM cafes
    UNION
    SELECT cafe_id, other FROM reach JOIN links ON one = reached
)
SELECT cafe_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY cafe_id
