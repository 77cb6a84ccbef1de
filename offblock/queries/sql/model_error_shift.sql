WITH latest AS (
    SELECT model, flight_id, label = prediction AS is_right,
        [0, 0.5, 81.3, 16.6][1 + 2 * label + prediction]::DOUBLE AS cost
    FROM flight_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model, flight_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
SELECT a.model AS model_a, b.model AS model_b,
    count(*) AS shared_flights,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg(a.cost) AS cost_a,
    avg(b.cost) AS cost_b
FROM latest a JOIN latest b ON a.flight_id = b.flight_id AND a.model < b.model
GROUP BY ALL
