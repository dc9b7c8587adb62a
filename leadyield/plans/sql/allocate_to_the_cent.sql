-- Largest-remainder shares, by ranking all claims of a month and cost line.
-- uses: cost_claims
SELECT
    lead_id, sourced_month, cost_line, weight,
    ((
        floor_cents + (
            row_number() OVER (pool ORDER BY remainder DESC, weight DESC, lead_id NULLS LAST)
            <= cents - sum(floor_cents) OVER pool
        )::INTEGER
    )::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS amount
FROM (
    SELECT
        c.*,
        (spend * 100)::HUGEINT AS cents,
        sum(weight) OVER (PARTITION BY sourced_month, c.cost_line) AS total,
        cents * weight // total AS floor_cents,
        cents * weight % total AS remainder
    FROM cost_claims c
    JOIN monthly_spend s ON s.month = c.sourced_month AND s.cost_line = c.cost_line
    WHERE weight > 0
)
WINDOW pool AS (PARTITION BY sourced_month, cost_line)
