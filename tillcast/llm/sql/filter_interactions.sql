WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
marks AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
),
verdicts AS (
    SELECT part, good, toxic,
           concat(
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text) THEN 'C' END,
               CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
           ) AS failed
    FROM texts
    LEFT JOIN marks USING (doc_id)
),
tally AS (
    SELECT part, failed, count(*) AS docs, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM verdicts
    GROUP BY ALL
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
           len(list_filter(range(1, step), lambda earlier: contains(failed, filter_order[earlier]))) > 0 AS gone
    FROM tally, orders, range(1, 6) AS steps(step)
),
steps AS (
    SELECT part, filter_order, step::INTEGER AS step, letter AS "filter",
           sum(docs * (NOT fails AND NOT gone)::INTEGER)::BIGINT AS kept,
           sum(docs * (fails AND NOT gone)::INTEGER)::BIGINT AS removed,
           sum(docs * (fails AND gone)::INTEGER)::BIGINT AS redundant,
           sum(docs * (failed = letter)::INTEGER)::BIGINT AS unique_fails,
           sum(good * (fails AND NOT gone)::INTEGER)::BIGINT AS good_lost,
           sum(toxic * (fails AND NOT gone)::INTEGER)::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley FROM steps
