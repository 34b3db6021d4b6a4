"""DuckDB reference queries that compute the expected output of selected corpus jobs from the source tables."""

CONVERSATION_DIGESTS = """
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id
)
"""

VERBATIM_LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, [place FOR place IN [{'word': i, 'label': CASE
        WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END} FOR i IN range(len(words))]
        IF place.label IS NOT NULL] AS found
    FROM split
)
SELECT doc_id, n_words, len(found) AS n_base, found[1].word AS first_word, found[-1].word AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN found])), ','), '') AS base_labels
FROM places
"""
