"""Brute-force DuckDB reference SQL for some of the corpus queries, comparing all pairs and all windows."""

from snaphist.llm.quality_rules import STOP_WORDS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

QUALITY_VERDICTS = rf"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM cut),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id),
judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           length(regexp_replace(whole, '[^\pL\pM]', '', 'g')) AS n_letters,
           len([word FOR word IN words IF lower(trim(word, '.,;:')) IN {tuple(sorted(STOP_WORDS))}]) AS n_stop_words,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•‣◦]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s? *$')]) AS n_ellipsis_lines,
           concat_ws(',',
               if(n_words < 20, 'too_short', NULL),
               if(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
               if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'odd_word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(2 * n_letters < word_chars, 'few_letters', NULL),
               if(2 * len(regexp_extract_all(whole, '\p{{Lu}}')) > n_letters, 'shouting', NULL),
               if(50 * n_stop_words < n_words, 'few_stop_words', NULL),
               if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
               if(10 * n_bullet_lines > 9 * len(lines), 'bullet_lines', NULL),
               if(2 * n_ellipsis_lines > len(lines), 'cut_off_lines', NULL)) AS failed_rules
    FROM cut LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged"""

NEAR_COPY_CLASSES = f"""
WITH RECURSIVE cut AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
           AS shingles
    FROM cut WHERE len(words) > 0),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, component_id, coalesce(n, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sets USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n FROM links GROUP BY doc_id) USING (doc_id)"""

TEXTS_WITHOUT_REPEATED_LINES = f"""
WITH cut AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(range(len(parts))) AS line_no, unnest(parts) AS line FROM cut),
sets AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(lower(line), {_WORD_PATTERN})) AS words
    FROM lines),
entries AS (SELECT place, len(words) AS size, unnest(words) AS word FROM sets),
repeated AS (
    SELECT DISTINCT a.place FROM entries a JOIN entries b ON a.word = b.word AND b.place < a.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, b.place, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
rewritten AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (repeated.place IS NULL), '') AS kept,
           count(repeated.place) AS n
    FROM sets LEFT JOIN repeated ON repeated.place = sets.place GROUP BY doc_id)
SELECT doc_id, kept AS text, coalesce(n, 0) AS n_removed_lines FROM documents LEFT JOIN rewritten USING (doc_id)"""
