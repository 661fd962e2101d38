WITH RECURSIVE split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * list_unique(words) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([instr(filter_order, fails[n]) FOR n IN range(1, length(fails) + 1)]),
                    6) AS goes
    FROM judged, orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step, count(*) FILTER (goes > step) AS kept,
       count(*) FILTER (goes = step) AS removed,
       count(*) FILTER (goes < step AND contains(fails, letter)) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (goes = step AND good) AS good_lost,
       count(*) FILTER (goes = step AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, steps.step, letter
