WITH texts AS (
    SELECT row_number() OVER () AS text_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT text_id, unnest(words) AS w, unnest(range(len(words))) AS place FROM texts),
grams AS (
    SELECT *, lag(w) OVER text AS v, lag(w, 2) OVER text AS u
    FROM placed WINDOW text AS (PARTITION BY text_id ORDER BY place)
),
-- Each count leaves out the text that is scored.
counted AS (
    SELECT text_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY text_id) AS others,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, text_id) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, text_id) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, text_id) AS c3
    FROM grams
),
scored AS (
    SELECT text_id, (place >= 1 AND c2 = 0) OR (place >= 2 AND c3 = 0) AS backed_off,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text
             WHEN c2 > 0 THEN c2 / lag(c1) OVER text * pow(0.4, least(place, 2) - 1)
             ELSE greatest(c1, 1) / greatest(others, 1) * pow(0.4, least(place, 2)) END AS score
    FROM counted WINDOW text AS (PARTITION BY text_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (backed_off) AS n_backed_off,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scored USING (text_id)
GROUP BY text_id, doc_id
