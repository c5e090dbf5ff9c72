-- Pairs of profiles with nearly the same name that share an account.
-- levenshtein counts bytes, so each pair is first rewritten in an alphabet of one-byte letters.
WITH members AS (
    SELECT DISTINCT patient_user_id AS account, profile.id,
        trim(regexp_replace(lower(name), '[' || :white_space || ']+', ' ', 'g')) AS spelling
    FROM consultation
    JOIN patient_profile profile ON profile.id = patient_profile_id
    WHERE spelling <> ''
), compared AS (
    SELECT a.id AS profile_id_a, b.id AS profile_id_b,
        array_to_string(list_distinct(string_split(a.spelling || b.spelling, '')), '') AS letters,
        array_to_string([chr(n::INT) FOR n IN range(1, length(letters) + 1)], '') AS bytes,
        levenshtein(translate(a.spelling, letters, bytes), translate(b.spelling, letters, bytes))
            AS edits
    FROM members a
    JOIN members b ON a.account = b.account AND a.id < b.id
)
SELECT profile_id_a, profile_id_b, edits::INT AS distance, count(*) AS shared_accounts
FROM compared
WHERE edits <= 2
GROUP BY ALL
