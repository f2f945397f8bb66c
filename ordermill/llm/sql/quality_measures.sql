WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id,
        unnest(list_transform(range(1, len(words) - 6), lambda n: {'start': n, 'words': words[n:n + 7]})) AS w
    FROM split
), covered AS (
    SELECT doc_id, unnest(range(w.start, w.start + 8)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w.words) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT place) FROM covered WHERE doc_id = split.doc_id) AS n_repeat_words
FROM split
