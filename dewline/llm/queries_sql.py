"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), links AS (
    SELECT a.place, b.place AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.place <> b.place AND list_cosine_similarity(a.v, b.v) >= 0.93
), reached(place, id) AS (
    SELECT place, vec_id FROM vectors UNION SELECT other, id FROM reached JOIN links USING (place)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.place = vectors.place) AS n_links, component_id,
       coalesce(vec_id = component_id, false) AS kept
FROM vectors JOIN (SELECT place, min(id) AS component_id FROM reached GROUP BY place) USING (place)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS place, doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]) AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
), stretches AS (
    SELECT place, size, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words))]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
), hits AS (
    SELECT place, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT place, item_id, start + unnest(range(size)) AS word FROM stretches JOIN windows USING (size, phrase))
    GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (place)
"""
