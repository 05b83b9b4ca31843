"""DuckDB equivalents of the SQL-expressible queries in :mod:`goose_egg.llm.queries`. They may compare all pairs."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 2, 1))),
        lambda n: concat_ws(' ', words[n + 1], words[n + 2], words[n + 3]))) AS shingles
    FROM split),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
      FROM pages)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, site_pages, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS split, count(*) OVER (PARTITION BY source) AS site_pages
          FROM documents)),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS pages
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines)),
judged AS (SELECT *, bare <> '' AND pages >= 3 AND pages / site_pages > 0.02 AS dropped FROM counted)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT dropped), '') END AS text,
       count(line)::INT AS n_lines, (count(*) FILTER (WHERE dropped))::INT AS n_dropped
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

# Expects a ``words`` table with one row per occurrence. Words one edit apart match once the edited letter is deleted.
VARIANTS_OF_WORDS = """
WITH RECURSIVE vocabulary AS MATERIALIZED (
    SELECT word, count(*) AS n FROM words WHERE length(word) >= 6 GROUP BY word HAVING n >= 5),
gapped AS MATERIALIZED (
    SELECT word, n, gap, word[:gap - 1] || word[gap + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(word) + 1)) AS gap FROM vocabulary)),
near AS (
    SELECT a.word, b.word AS other, b.n AS other_n FROM gapped a JOIN gapped b USING (gap, rest) WHERE a.word <> b.word
    UNION SELECT a.word, b.word, b.n FROM gapped a JOIN vocabulary b ON a.rest = b.word
    UNION SELECT b.word, a.word, a.n FROM gapped a JOIN vocabulary b ON a.rest = b.word),
linked AS MATERIALIZED (
    SELECT word, n, count(other) AS n_near,
           CASE WHEN max(other_n) >= 5 * n THEN first(other ORDER BY other_n DESC, other) END AS form,
           CASE WHEN max(other_n) >= 5 * n THEN max(other_n) END AS form_n
    FROM vocabulary LEFT JOIN near USING (word) GROUP BY word, n),
rooted AS (
    SELECT word, word AS root FROM linked WHERE form IS NULL
    UNION ALL SELECT linked.word, root FROM rooted JOIN linked ON form = rooted.word)
SELECT word, form, root, n, n_near, form_n FROM linked JOIN rooted USING (word)
"""

DOCUMENT_WORDS = r"""
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""

SPELLING_VARIANTS = f"WITH words AS ({DOCUMENT_WORDS}) FROM ({VARIANTS_OF_WORDS})"

HARD_NEGATIVES = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
           list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score QUALIFY rank <= 5
"""
