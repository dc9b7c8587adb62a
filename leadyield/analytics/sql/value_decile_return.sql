-- Return per decile of predicted sales, by ranking all rows of a channel.
-- uses: wide_fact
SELECT *, {{net_return_percent}} AS net_return_rate
FROM (
    SELECT
        sales_channel, decile, min(amount) AS min_amount, max(amount) AS max_amount,
        {{return_totals}}
    FROM (
        SELECT
            *,
            predicted_sales_amount AS amount,
            if(
                amount IS NULL,
                NULL,
                1 + 10 * (rank() OVER (channel ORDER BY amount NULLS LAST) - 1)
                    // count(amount) OVER channel
            )::INTEGER AS decile
        FROM wide_fact
        WHERE reported
        WINDOW channel AS (PARTITION BY sales_channel)
    ) f
    GROUP BY ALL
)
