"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content != ''),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER ahead AS last_line,
        [content, lead(content, 1) OVER ahead, lead(content, 2) OVER ahead] AS contents
    FROM filled WINDOW ahead AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS removed
    FROM (FROM windows
          QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1)),
ranges AS (
    SELECT doc_id, list({'start': low, 'end': high + 1} ORDER BY low) AS removed_lines
    FROM (
        SELECT doc_id, min(number) AS low, max(number) AS high
        FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run
              FROM covered)
        GROUP BY doc_id, run)
    GROUP BY doc_id),
rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id) LEFT JOIN ranges USING (doc_id)"""

LINKED_VECTORS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda it: isfinite(it))) = len(embedding)
        AND len(list_filter(embedding, lambda it: it != 0)) > 0),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id"""
