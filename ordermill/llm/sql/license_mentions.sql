WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, list_transform(range(len(words)), lambda n: CASE
        WHEN words[n + 1:n + 4] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN words[n + 1:n + 2] = ['apache', 'license'] THEN 'apache'
        WHEN words[n + 1:n + 2] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[n + 1:n + 2] = ['mit', 'license'] THEN 'mit'
    END) AS labels
    FROM split
), placed AS (
    SELECT *, list_filter(range(n_words), lambda n: labels[n + 1] IS NOT NULL) AS places FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base, list_min(places) AS first_word, list_max(places) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
