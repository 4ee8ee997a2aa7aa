"""DuckDB statements for what is exact in the corpus queries, over views named after their tables.

They compare whole strings and all pairs, and share neither a hash nor a constant with the operators.
"""


def _words_cte(text: str) -> str:
    """`docs` numbers the rows, since ids may be null or repeat, and `words` has each word with its `place`."""
    return rf"""
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, text,
           regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+') AS word_list, len(word_list) AS n_words
    FROM documents
),
words AS (SELECT doc, n_words, unnest(word_list) AS word, generate_subscripts(word_list, 1) AS place FROM docs)"""


_WORDS_CTE = _words_cte("text")
_LOWER_WORDS_CTE = _words_cte(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _windows_cte(width: int) -> str:
    return f"""
windows AS (
    SELECT *, place + {width - 1} <= n_words AS is_whole,
           string_agg(word, ' ') OVER (
               PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
           ) AS phrase
    FROM words
)"""


def _covered_words_cte(width: int, same: str) -> str:
    """`covered` says of each word whether it is `in_repeat`: in a window that another equals in the columns `same`."""
    return f"""{_windows_cte(width)},
starts AS (SELECT doc, place, word, is_whole AND count(*) OVER (PARTITION BY {same}) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS {width - 1} PRECEDING) AS in_repeat
    FROM starts
)"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE {_LOWER_WORDS_CTE}, {_windows_cte(5)},
shingles AS MATERIALIZED (SELECT DISTINCT doc, phrase FROM windows WHERE is_whole OR place = 1),
sizes AS (SELECT doc, count(*) AS n_shingles FROM shingles GROUP BY doc),
pairs AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS common FROM shingles a JOIN shingles b USING (phrase) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reached(doc, reached_id) AS (
    SELECT doc, doc_id FROM docs UNION SELECT other, reached_id FROM reached JOIN links ON one = doc
),
components AS (SELECT doc, min(reached_id) AS component_id FROM reached GROUP BY doc)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id
FROM docs LEFT JOIN sizes USING (doc) JOIN components USING (doc)
"""

REPEATED_WINDOWS = f"""
WITH {_WORDS_CTE}, {_covered_words_cte(35, same="phrase")}
SELECT doc_id, n_words, count(*) FILTER (in_repeat) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT in_repeat), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id, n_words
"""

BASE_RULE_COUNTS = rf"""
WITH {_WORDS_CTE}, {_covered_words_cte(5, same="doc, phrase")},
repeats AS (SELECT doc, count(*) AS repeat_words FROM covered WHERE in_repeat GROUP BY doc),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM docs
)
SELECT doc_id, n_words,
       length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc)
"""

# DuckDB has no CRC-32, so it is worked out bit by bit. 3988292384 is its polynomial, 0xEDB88320.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    [4294967295] || [(ascii(concat(doc_id)[i // 8 + 1]) >> (i % 8)) & 1 FOR i IN range(8 * length(concat(doc_id)))],
    lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384)
))"""

UNIGRAM_LIKELIHOODS = f"""
WITH {_LOWER_WORDS_CTE},
folds AS (SELECT doc, doc_id, doc_id IS NULL OR {_ID_CHECKSUM} % 7 = 2 AS held_out FROM docs),
tokens AS (SELECT * FROM (SELECT doc, word FROM words UNION ALL SELECT doc, '' FROM docs) JOIN folds USING (doc)),
counts AS (SELECT word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc, doc_id, held_out
"""

# Sources fill up in the order of size per weight. The true words per weight are the most that any prefix leaves.
SOURCE_TARGETS = f"""
WITH {_WORDS_CTE},
sources AS (
    SELECT source, sum(n_words)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM docs GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER filled, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER filled, 0)) AS words_per_weight
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, n_words AS size, source_size,
       least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
"""


def _assignment_cte(after: int) -> str:
    """`assigned_<after>`: each vector's nearest of `centroids_<after>`."""
    return f"""
assigned_{after} AS MATERIALIZED (
    SELECT vec, vec_id, point, cluster,
           list_sum(list_transform(list_zip(point, centroid), lambda x: (x[1] - x[2]) * (x[1] - x[2])))::BIGINT
               AS distance
    FROM points, centroids_{after}
    QUALIFY row_number() OVER (PARTITION BY vec ORDER BY distance, cluster) = 1
)"""


def _lloyd_iteration_cte(number: int) -> str:
    return f"""{_assignment_cte(number - 1)},
means_{number} AS (
    SELECT cluster, place, (sum(x) - ((sum(x) % count(*)) + count(*)) % count(*)) // count(*) AS mean
    FROM (SELECT cluster, unnest(point) AS x, generate_subscripts(point, 1) AS place FROM assigned_{number - 1})
    GROUP BY cluster, place
),
centroids_{number} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{number - 1}
    LEFT JOIN (SELECT cluster, list(mean::BIGINT ORDER BY place) AS moved FROM means_{number} GROUP BY cluster)
    USING (cluster)
)"""


VECTOR_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id) NULLS LAST, embedding) AS vec, vec_id,
           list_transform(embedding, lambda x: try_cast(floor(256 * x::DOUBLE) AS BIGINT)) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids_0 AS (SELECT (vec - 1)::INTEGER AS cluster, point AS centroid FROM points WHERE vec <= 40),
{",".join(_lloyd_iteration_cte(number) for number in range(1, 6))},
{_assignment_cte(5)}
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_5 JOIN centroids_5 USING (cluster)
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS MATERIALIZED (
    SELECT part,
           if(len(words) < 50, 'A', '')
           || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min(list_filter(range(1, 6), lambda place: contains(failed, filter_order[place]))), 6)
               AS gone_at
    FROM judged, steps
),
counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (gone_at > step) AS kept,
           count(*) FILTER (gone_at = step) AS removed,
           count(*) FILTER (gone_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (gone_at = step AND is_good) AS good_lost,
           count(*) FILTER (gone_at = step AND is_toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
