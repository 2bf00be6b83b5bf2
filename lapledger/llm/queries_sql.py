"""DuckDB SQL reference implementations for some of the reports in ``queries``."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
), components AS (
    SELECT id, min(other) AS component_id FROM reached GROUP BY id
)"""

SUBSTRING_DEDUP = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER behind AS removed
    FROM repeats
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

MINHASH_DEDUP = f"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS words FROM documents
), nodes AS (
    SELECT id, list_distinct(
        [array_to_string(words[n + 1:n + 5], ' ')
         FOR n IN range(greatest(len(words) - 4, least(len(words), 1)))]
    ) AS shingles
    FROM split
), members AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT a.id, b.id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

EMBEDDING_DEDUP = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), linkable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
), links AS (
    SELECT a.id, b.id AS other
    FROM linkable a JOIN linkable b USING (label)
    WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id)
GROUP BY id, component_id
"""
