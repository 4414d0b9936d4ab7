"""Unoptimized DuckDB reference SQL that defines the expected results of some of the corpus queries."""

EMBEDDING_NEIGHBORS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q
    JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 10
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, i, 5))::INT + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, range(1, 6) AS sizes(size)
), frequent AS (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, count(*) AS n FROM occurrences WHERE size = 1 GROUP BY lang
), parts AS (
    SELECT lang, phrase, size, f, first, last, array_to_string(string_split(phrase, ' ')[first:last], ' ') AS part
    FROM frequent, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first <= last AND last <= size AND last - first + 1 < size
), scored AS (
    SELECT head.lang, head.phrase, head.f AS a, l.f AS l, r.f AS r, n,
        (1000 * head.f::HUGEINT * n // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM parts head
    JOIN parts tail ON tail.lang = head.lang AND tail.phrase = head.phrase
        AND tail.first = head.last + 1 AND tail.last = head.size
    JOIN frequent l ON (l.lang, l.phrase) = (head.lang, head.part)
    JOIN frequent r ON (r.lang, r.phrase) = (tail.lang, tail.part)
    JOIN totals ON totals.lang = head.lang
    WHERE head.first = 1 AND NOT EXISTS (
        FROM parts longer WHERE longer.lang = head.lang AND longer.part = head.phrase AND longer.f >= head.f
    )
    QUALIFY row_number() OVER (PARTITION BY head.lang, head.phrase ORDER BY score, head.last) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
