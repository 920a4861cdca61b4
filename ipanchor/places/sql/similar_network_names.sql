WITH entries AS (
    SELECT DISTINCT country_code, network_id, latitude, longitude, regexp_extract_all(
        translate(ssid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '(?s).'
    ) AS letters
    FROM network_dictionary WHERE country_code <> '' AND network_id <> '' AND ssid <> '' AND $is_placed
), nearby AS MATERIALIZED (
    SELECT *, $geodesic_m AS metres FROM (
        SELECT country_code, a.network_id AS network_a, b.network_id AS network_b,
            a.letters AS letters_a, b.letters AS letters_b,
            list_distinct(a.letters || b.letters) AS alphabet,
            a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
        FROM entries a JOIN entries b USING (country_code)
        WHERE a.network_id < b.network_id AND abs(a.latitude - b.latitude) <= 0.003
    ) WHERE $sphere_m <= 300
)
-- DuckDB's levenshtein counts bytes, so each pair is first respelled in one-byte characters.
SELECT country_code, network_a, network_b, min(pair_edits) AS edits, min(metres) AS distance_m
FROM (
    SELECT *, levenshtein(
        array_to_string(list_transform(letters_a, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(letters_b, lambda c: chr(list_position(alphabet, c))), '')
    ) AS pair_edits
    FROM nearby WHERE metres <= 250
) WHERE pair_edits <= 3 GROUP BY ALL
