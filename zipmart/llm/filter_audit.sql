-- Effect of five text filters at every step of all 120 orders, counted document by document.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failing AS (
    SELECT t.doc_id, t.part,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM texts t LEFT JOIN labels l ON t.doc_id = l.doc_id
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, substr(filter_order, step, 1) AS letter, substr(filter_order, 1, step - 1) AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), groups AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failing GROUP BY ALL
), judged AS (
    SELECT g.*, s.*, contains(failed, letter) AS fails,
           earlier <> '' AND failed <> translate(failed, earlier, '') AS gone
    FROM groups g, steps s
), counted AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step, letter,
           coalesce(sum(n) FILTER (NOT gone AND NOT fails), 0) AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND fails), 0) AS redundant,
           coalesce(sum(n) FILTER (failed = letter), 0) AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND fails), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (NOT gone AND fails), 0) AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter) AS shapley FROM counted
