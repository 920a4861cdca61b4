"""Reference implementations of selected corpus queries, in DuckDB SQL over a ``documents`` table.

They are written for readability and for testing on small datasets, not for running at scale.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, {_WORDS_SQL} AS words FROM documents
),
places AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT n, doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS run
    FROM texts
),
repeats AS (SELECT n, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
kept AS (
    SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN (SELECT n, unnest(range(start, start + 50)) AS place FROM repeats)
    USING (n, place) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (n)
"""

HOST_QUALITY = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, nullif(lower(trim(source)), '') AS host,
        {_WORDS_SQL} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [l FOR l IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT n, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS run
    FROM texts
),
twins AS (SELECT n, start FROM windows QUALIFY count(*) OVER (PARTITION BY n, run) > 1),
covered AS (
    SELECT n, count(DISTINCT place) AS places
    FROM (SELECT n, unnest(range(start, start + 3)) AS place FROM twins) GROUP BY n
),
judged AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(places, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR n_symbols > 1e-1 * n_words OR n_dup_lines > 3e-1 * len(lines) AS rule_failed,
        host
    FROM texts LEFT JOIN covered USING (n)
),
hosts AS (
    SELECT host, count(*) AS size, avg(rule_failed::INT) AS rate
    FROM judged WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS spread,
        avg(1 / size) OVER () AS by_chance
    FROM hosts
),
shrunk AS (
    SELECT host, spread / nullif(mean * (1 - mean), 0) - by_chance AS excess,
        least(IF(excess > 0, greatest((1 - by_chance) / excess - 1, 1), NULL), 1000) AS weight,
        (rate * size + mean * weight) / (size + weight) AS host_failure_rate,
        host_failure_rate > 0.5 AS is_blocked
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND is_blocked IS NOT TRUE AS kept, rule_failed, host, host_failure_rate,
    is_blocked IS TRUE AS host_blocked
FROM judged LEFT JOIN shrunk USING (host)
"""
