SELECT model, n AS scored_rows,
    (16.6 * tp + 81.3 * fn + 0.5 * fp)::DOUBLE / n AS expected_cost,
    (81.3 * (tp + fn))::DOUBLE / n AS flag_none_cost,
    (16.6 * (tp + fn) + 0.5 * (fp + tn))::DOUBLE / n AS flag_all_cost
FROM $confusion
