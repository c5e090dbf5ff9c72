-- The events that the anchor rule flags, for typed diagnoses and for prescriptions.
-- reads: screening_events
WITH occurrences AS (
    SELECT consultation_id, profile_id, dt, 'diagnosis' AS rule,
        unnest(string_split(icdx, ',')) AS series
    FROM screening_events
    UNION ALL
    SELECT consultation_id, profile_id, dt, 'prescription', prescription_flag::VARCHAR
    FROM screening_events
), timelines AS (
    SELECT rule, profile_id, series, list(dt ORDER BY dt) AS days FROM occurrences GROUP BY ALL
), marks AS (
    SELECT rule, profile_id,
        list_distinct(flatten(list(flatten(
            [days[n - 1:n] FOR n IN range(3, len(days) + 1) IF days[n] - days[n - 2] <= 7]
        )))) AS marked
    FROM timelines
    GROUP BY ALL
), anchors AS (
    SELECT rule, profile_id, series, days,
        [n FOR n IN range(1, len(days) + 1) IF list_contains(marked, days[n])][3] AS place
    FROM timelines
    JOIN marks USING (rule, profile_id)
), flagged_days AS (
    SELECT rule, profile_id, series, unnest(days[place - 2:place]) AS dt FROM anchors
)
SELECT * FROM occurrences SEMI JOIN flagged_days USING (rule, profile_id, series, dt)
