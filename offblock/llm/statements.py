"""Brute-force reference implementations of the corpus queries in DuckDB SQL.

The tests compare query results against these. Each statement returns only the columns that do not
depend on a trained model or random sampling.
"""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALISED_TEXT = _ASCII_LOWER_SQL.format("coalesce(text, '')")
_NON_BLANK_WORDS = rf"regexp_extract_all({_NORMALISED_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_NORMALISED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_NON_BLANK_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    -- The words per unit of weight if just the sources that fill up sooner are capped.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size,
    least(weight * (SELECT max(level) FROM levels), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

URL_RULE_MATCHES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
),
parsed AS (
    SELECT page_id,
        {_ASCII_LOWER_SQL.format("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM parsed
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n FROM benchmark
),
windows AS (
    SELECT item_id, n, unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS passage
    FROM items WHERE n > 0
),
passages AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
        unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(greatest(len(words) - 2, 1))]
    ) AS shingle
    FROM (SELECT doc_id, {_NON_BLANK_WORDS} AS words FROM documents) WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

_NEAREST_ENTRIES = """
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM cells JOIN {book} USING (part, slot) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""
_REFINED_BOOK = f"""
    SELECT part, slot, entry, coalesce(centre, y) AS y FROM {{book}} LEFT JOIN (
        SELECT slot, entry, floor(sum(x) / count(*))::BIGINT AS centre
        FROM cells JOIN ({_NEAREST_ENTRIES}) USING (vec_id, part) GROUP BY slot, entry
    ) USING (slot, entry)
"""

COMPRESSED_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v,
        greatest(1, (max(len(embedding)) OVER () + 15) // 16) AS width
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
cells AS (
    SELECT vec_id, slot // width AS part, slot, coalesce(x, 0) AS x
    FROM (SELECT vec_id, width, unnest(range(16 * width)) AS slot, unnest(v) AS x FROM vectors)
),
seeds AS (
    SELECT part, slot, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, x AS y
    FROM cells QUALIFY entry < 64
),
refined AS ({_REFINED_BOOK.format(book="seeds")}),
final AS ({_REFINED_BOOK.format(book="refined")}),
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM ({_NEAREST_ENTRIES.format(book="final")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, slot)) FROM final) AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)
"""

# DuckDB has no CRC-32, so this statement reads the held-out ids from a held_out(doc_id) table.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out) AS held_out,
        unnest(list_append({_NON_BLANK_WORDS}, ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
