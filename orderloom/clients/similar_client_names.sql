-- Client names at one postcode that are one or two edits apart.
WITH names AS (
    SELECT DISTINCT replace(lower(delivery_postcode), ' ', '') AS postcode_key,
           trim(lower(client_name), ' ') AS client_key
    FROM (FROM order_lines UNION ALL BY NAME FROM dim_delivery_details)
    WHERE postcode_key <> ''
),
-- levenshtein counts bytes here, so each pair is first rewritten in single-byte characters.
pairs AS (
    SELECT postcode_key, a.client_key AS client_a, b.client_key AS client_b,
           array_to_string(list_distinct(string_split(client_a || client_b, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM names a JOIN names b USING (postcode_key)
    WHERE client_a < client_b AND abs(length(client_a) - length(client_b)) <= 2
)
SELECT postcode_key, client_a, client_b, levenshtein(
           translate(client_a, letters, bytes), translate(client_b, letters, bytes)
       )::INTEGER AS edit_distance
FROM pairs WHERE edit_distance <= 2
