"""Brute-force (all-pairs) DuckDB versions of the corpus queries that can be expressed in SQL."""


def _components_ctes(table_name: str, id_col: str) -> str:
    """Build CTEs over ``links`` for each item's component (minimum reachable id) and degree."""
    return f"""
    reach(id, other) AS (
        SELECT {id_col}, {id_col} FROM {table_name}
        UNION SELECT id, b FROM reach JOIN links ON other = a),
    components AS (SELECT id AS {id_col}, min(other) AS component_id FROM reach GROUP BY id),
    degrees AS (
        SELECT {id_col}, count(b) AS n_links FROM {table_name} LEFT JOIN links ON {id_col} = a GROUP BY {id_col})
    """


JACCARD_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM texts),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM held x JOIN held y USING (shingle)
    WHERE x.doc_id != y.doc_id GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))),
{_components_ctes("sets", "doc_id")}
SELECT doc_id, len(shingles) AS n_shingles, component_id FROM sets JOIN components USING (doc_id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.93),
{_components_ctes("embeddings", "vec_id")}
SELECT vec_id, n_links, component_id, vec_id = component_id AS kept
FROM components JOIN degrees USING (vec_id)
"""

_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"
BENCHMARK_CONTAMINATION = f"""
WITH doc_words AS (
    SELECT doc_id, len(words) AS doc_length, unnest(words) AS word, unnest(range(len(words))) AS i
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
item_words AS (
    SELECT item_id, len(words) AS item_length, unnest(words) AS word, unnest(range(len(words))) AS j
    FROM (SELECT DISTINCT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) >= 8),
alignments AS (
    SELECT doc_id, item_id, i - j AS shift, doc_length, item_length,
           least(item_length, 13) AS width, list(j) AS agreeing
    FROM doc_words JOIN item_words USING (word) GROUP BY ALL HAVING count(*) >= 7),
windows AS (SELECT *, unnest(range(item_length - width + 1)) AS first FROM alignments),
found AS (
    SELECT doc_id, item_id, shift, max(first + width) - min(first) AS words FROM windows
    WHERE first + shift BETWEEN 0 AND doc_length - width
      AND 13 * len([j FOR j IN agreeing IF j >= first AND j < first + width]) >= 11 * width
    GROUP BY ALL)
SELECT doc_id, count(words) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
       coalesce(max(words), 0)::INT AS longest_overlap
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
