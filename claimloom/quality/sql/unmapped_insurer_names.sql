-- Payer spellings that the alias sheets lack, with the nearest known spelling.
-- levenshtein counts bytes, so each pair is first rewritten in an alphabet of one-byte letters.
WITH known AS (
    SELECT DISTINCT lower(trim(unnest([alias_text, insurance_name]), :white_space)) AS nearest
    FROM insurer_alias
    WHERE insurance_name IS NOT NULL
), used AS (
    SELECT lower(trim(typed, :white_space)) AS spelling,
        count(*) FILTER (feed = 'discharge') AS discharge_rows,
        count(*) FILTER (feed = 'invoice') AS invoice_rows
    FROM (
        SELECT payor_name AS typed, 'discharge' AS feed FROM discharge
        UNION ALL
        SELECT payor, 'invoice' FROM invoice_line
    )
    GROUP BY ALL
), unmapped AS (
    SELECT * FROM used ANTI JOIN known ON nearest = spelling WHERE spelling NOT IN ('', 'nan')
), compared AS (
    SELECT spelling, nearest,
        array_to_string(list_distinct(string_split(spelling || nearest, '')), '') AS letters,
        array_to_string([chr(n::INT) FOR n IN range(1, length(letters) + 1)], '') AS bytes,
        levenshtein(translate(spelling, letters, bytes), translate(nearest, letters, bytes))
            AS edits
    FROM unmapped, known
), best AS (
    SELECT DISTINCT ON (spelling) spelling, nearest, edits::INT AS distance FROM compared
    WHERE edits <= 3
    ORDER BY spelling, edits, nearest
)
SELECT * FROM unmapped LEFT JOIN best USING (spelling)
