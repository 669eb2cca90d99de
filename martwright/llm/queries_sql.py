"""DuckDB reference implementations of the corpus queries expressible in SQL, without indexes or fingerprints."""

PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, row_number() OVER () AS n,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS url
    FROM pages
), urls AS (
    SELECT page_id, n, translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        url.path AS path, url.query AS query
    FROM parts
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns(pattern, regex) AS (
    VALUES ('adult^x', ' adult x '), ('porn', ' porn '), ('xxx', ' xxx '), ('casino', ' casino '),
        ('free^bet*', ' free bet'), ('cheap^pill*', ' cheap pill'), ('viagra', ' viagra '),
        ('link^farm', ' link farm '), ('spam^farm', ' spam farm '), ('ads^track*', ' ads track'),
        ('/ads/*.js', '/ads/.*\.js ')
), judged AS (
    SELECT *,
        (SELECT max((length(site || prefix), verdict, site || prefix)) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS by_site,
        (SELECT max((length(pattern), pattern)) FROM patterns
            WHERE regexp_matches('#' || lower(host || path || query) || '#', replace(regex, ' ', '[^a-z0-9]')))
            AS by_pattern
    FROM urls
)
SELECT page_id, host, path, by_site[3] AS rule,
    coalesce(by_site[2], if(by_pattern IS NULL, 'allow', 'block')) AS verdict, by_pattern[2] AS pattern
FROM judged
"""

EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

# Covers only the `document_licenses` columns determined by literal license name matches.
NAMED_LICENSES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), listed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM split
), named AS (
    SELECT row, start, CASE word || ' ' || lead(word) OVER onward
        WHEN 'mit license' THEN 'mit' WHEN 'apache license' THEN 'apache'
        WHEN 'general public' THEN if(lead(word, 2) OVER onward = 'license', 'gpl', NULL) END AS label
    FROM listed
    WINDOW onward AS (PARTITION BY row ORDER BY start)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN named USING (row)
GROUP BY row, doc_id, n_words
"""

HARD_NEGATIVE_TRIPLES_SQL = """
WITH vectors AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS same_label,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    FROM scored WHERE same_label QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positives.id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, positives.id ORDER BY scored.score DESC, scored.id)::INT AS rank,
    scored.id AS negative_id, positives.score AS positive_score, scored.score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT scored.same_label AND 100 * scored.score BETWEEN 50 * positives.score AND 95 * positives.score
QUALIFY rank <= 3
"""
