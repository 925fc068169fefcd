"""DuckDB SQL equivalents of selected ``queries`` functions, over the ``documents`` and ``conversations`` tables."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

QUALITY_MEASURES_SQL = rf"""
WITH split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triple AS (
    SELECT doc_id, place, word, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
    FROM word WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM triple WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1)
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(DISTINCT place) FROM covered c WHERE c.doc_id = s.doc_id) AS n_repeat_words,
       len(words) < 50 OR 2 * (SELECT count(DISTINCT place) FROM covered c WHERE c.doc_id = s.doc_id) > len(words)
           AS base_failed
FROM split s"""

CHAT_DIGESTS_SQL = """
WITH turn AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss_text
    FROM turn GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(loss_text) AS loss_chars,
       sha256(loss_text) AS loss_sha256
FROM joined"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents
), split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place : place + 2], ' ')
                                  FOR place IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM split
), entry AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), link AS (
    SELECT a.doc_id, b.doc_id AS partner FROM entry a JOIN entry b USING (shingle) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, partner FROM reach JOIN link ON link.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM link WHERE link.doc_id = sets.doc_id) AS n_links
FROM sets"""
