-- Personalised PageRank from the flagged patients over the patient-doctor network.
-- reads: master_table
WITH RECURSIVE visits AS (
    SELECT {'node_kind': 'patient', 'node_id': profile_id::BIGINT} AS patient,
        {'node_kind': 'doctor', 'node_id': doctor_id} AS doctor,
        max(coalesce(is_consult_in_a_day, multiple_prescription_order, multiple_icdx, 0)) AS flagged
    FROM master_table
    WHERE profile_id IS NOT NULL AND doctor_id IS NOT NULL
    GROUP BY ALL
), arcs AS (
    SELECT patient AS sender, doctor AS receiver, flagged FROM visits
    UNION ALL
    SELECT doctor, patient, 0 FROM visits
), nodes AS (
    SELECT sender AS node, count(*) AS degree,
        max(flagged) / greatest(sum(max(flagged)) OVER (), 1) AS initial
    FROM arcs
    GROUP BY sender
), scores AS (
    SELECT 0 AS step, node, degree, initial AS score FROM nodes
    UNION ALL
    SELECT step + 1, nodes.node, nodes.degree, 0.15 * initial + 0.85 * sum(score / scores.degree)
    FROM scores
    JOIN arcs ON sender = scores.node
    JOIN nodes ON nodes.node = receiver
    WHERE step < 10
    GROUP BY step, nodes.node, nodes.degree, initial
)
SELECT unnest(node), score FROM scores WHERE step = 10
