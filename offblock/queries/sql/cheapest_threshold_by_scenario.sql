WITH priced AS (
    SELECT model, price.scenario, threshold, tp + fp AS flagged_rows, tp + fn + fp + tn AS n,
        sum(price.cost::DECIMAL(18, 2) * [tn, fp, fn, tp][1 + 2 * price.label + price.prediction])
            AS total
    FROM (SELECT *, unnest((SELECT list(error_costs) FROM error_costs)) AS price FROM $decisions)
    GROUP BY ALL
)
SELECT model, scenario, threshold, flagged_rows, total::DOUBLE / n AS expected_cost
FROM priced
QUALIFY row_number() OVER (PARTITION BY model, scenario ORDER BY total, threshold DESC) = 1
