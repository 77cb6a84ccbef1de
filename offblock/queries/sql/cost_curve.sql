SELECT * EXCLUDE (total),
    total::DOUBLE / (tp + fn + fp + tn) AS expected_cost,
    row_number() OVER (PARTITION BY model ORDER BY total, threshold DESC) = 1 AS is_cheapest
FROM (SELECT *, 16.6 * tp + 81.3 * fn + 0.5 * fp AS total FROM $decisions)
