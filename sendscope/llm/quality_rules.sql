WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
starts AS (
    SELECT row, start,
           string_agg(word, ' ') OVER (
               PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS phrase
    FROM (SELECT row, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM worded)
),
twins AS (
    SELECT row, start FROM starts QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1
),
repeats AS (
    SELECT row, count(DISTINCT place) AS covered
    FROM (SELECT row, unnest([start, start + 1, start + 2]) AS place FROM twins)
    GROUP BY row
),
judged AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS rules_failed
    FROM worded LEFT JOIN repeats USING (row)
),
hosts AS (
    SELECT source, count(*) AS total, count(*) FILTER (rules_failed) AS failures
    FROM judged WHERE source IS NOT NULL GROUP BY source
),
moments AS (
    SELECT *, avg(failures / total) OVER () AS mean, var_samp(failures / total) OVER () AS spread,
           avg(1 / total) OVER () AS by_chance
    FROM hosts
),
shrunk AS (
    SELECT source,
           CASE WHEN spread IS NULL OR mean IN (0, 1) OR by_chance = 1 THEN 2
                ELSE greatest(2, 1 / greatest(
                    (spread / (mean * (1 - mean)) - by_chance) / (1 - by_chance), 1 / 1001) - 1)
           END AS weight,
           (failures + mean * weight) / (total + weight) AS host_failure_rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT rules_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       rules_failed, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM judged LEFT JOIN shrunk USING (source)
