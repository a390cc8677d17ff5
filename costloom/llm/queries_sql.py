"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_gone FROM later
)
SELECT doc_id, count(word) AS n_words, count(is_gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[place : place + size - 1], ' ') AS phrase, size,
           count(*) AS f
    FROM (SELECT *, unnest(range(1, 6)) AS size
          FROM (SELECT *, generate_subscripts(words, 1) AS place FROM worded))
    WHERE place + size - 1 <= len(words) GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS MATERIALIZED (
    SELECT lang, phrase, size, f AS a FROM counts WHERE size > 1 AND f >= 100
), cuts AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[: k], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def _assign_clusters_sql(iteration: int) -> str:
    return f"""
    assigned{iteration} AS MATERIALIZED (
        SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
        FROM components JOIN centroids{iteration} USING (place) GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _update_centroids_sql(iteration: int) -> str:
    # Integer division truncates toward zero, so subtract the remainder first to get floor division.
    return f"""
    centroids{iteration + 1} AS MATERIALIZED (
        SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, c) AS c
        FROM centroids{iteration} LEFT JOIN (
            SELECT cluster, place, sum(x) AS total, count(*) AS n
            FROM components JOIN assigned{iteration} USING (vec_id) GROUP BY cluster, place
        ) USING (cluster, place))"""


VECTOR_CLUSTERS = f"""
WITH kept AS (
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(1024 * unnest(embedding)::DOUBLE)::HUGEINT AS x
    FROM kept
), centroids0 AS MATERIALIZED (
    SELECT cluster, place, x AS c FROM components JOIN (
        SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster
        FROM kept QUALIFY cluster < 8
    ) USING (vec_id)
), {",".join(f"{_assign_clusters_sql(i)}, {_update_centroids_sql(i)}" for i in range(10))}, {_assign_clusters_sql(10)}
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned10 JOIN (
    SELECT cluster, sha256(string_agg(c::TEXT, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids10 GROUP BY cluster
) USING (cluster)
"""
