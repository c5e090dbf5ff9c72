-- The nearest flagged patient of everyone tied to one through accounts and cards.
-- reads: master_table
WITH RECURSIVE uses AS (
    SELECT DISTINCT profile_id, user_id, member_code FROM master_table WHERE profile_id IS NOT NULL
), neighbours AS (
    SELECT a.profile_id AS one, b.profile_id AS other FROM uses a JOIN uses b USING (user_id)
    UNION
    SELECT a.profile_id, b.profile_id FROM uses a JOIN uses b USING (member_code)
    WHERE member_code <> ''
), reach(profile_id, hops, nearest_flagged) USING KEY (profile_id) AS (
    SELECT DISTINCT profile_id, 0, profile_id FROM master_table
    WHERE 1 IN (is_consult_in_a_day, multiple_prescription_order, multiple_icdx)
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_flagged)
    FROM reach
    JOIN neighbours ON one = profile_id
    WHERE other NOT IN (SELECT profile_id FROM recurring.reach)
    GROUP BY other
)
SELECT * FROM reach
