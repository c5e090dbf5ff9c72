-- The tokens of each distinct diagnosis list in the two feeds, before repair.
WITH lists AS (
    SELECT icdx AS typed FROM discharge UNION SELECT icdx FROM invoice_line
), pieces AS (
    SELECT typed, unnest(string_split(translate(typed, '"''', ''), ',')) AS piece FROM lists
), scrubbed AS (
    SELECT typed, trim(replace(piece, 'nan', ''), :white_space) AS bare,
        upper(if(suffix(bare, '.'), bare[:-2], bare)) AS phrase
    FROM pieces
), parts AS (
    SELECT typed, phrase, unnest(string_split(phrase, '&')) AS part FROM scrubbed
), words AS (
    SELECT typed,
        unnest(if(regexp_matches(phrase, '[A-Za-z]') AND regexp_matches(phrase, '[0-9]'),
            string_split(part, ' '), [''])) AS word
    FROM parts
)
SELECT typed, if(length(word) <= 10, trim(word, :white_space), '') AS raw_token FROM words
