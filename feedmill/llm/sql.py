"""Brute-force DuckDB reference queries for the corpus jobs. Input tables must have unique ids."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM runs JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule,
       CASE WHEN verdict IS NOT NULL THEN verdict
            WHEN regexp_matches('.' || host, '(?s)casino|porn|[.]xxx$|[.]ads.?[.]|[.]adserver')
              OR regexp_matches(path, '(?s)/wp-admin/|/wp-login|/cart/|/checkout/|/tag/.*/page/') THEN 'block'
            ELSE 'allow' END AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

REPEATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (SELECT *, regexp_replace({_LOWER}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS lost FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY position) FILTER (NOT lost), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 2], ' ')
                                  FOR i IN range(1, greatest(len(words) - 1, least(len(words), 1) + 1))]) AS shingles
    FROM docs),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM entries x JOIN entries y USING (shingle) WHERE x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = sets.doc_id) AS n_links
FROM sets
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT list_contains($held_out, doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""
