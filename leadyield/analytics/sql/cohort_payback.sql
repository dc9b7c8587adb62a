-- Each row's monthly payments, summed at every age of its cohort.
-- uses: wide_fact
SELECT *, revenue_to_date >= cohort_cac AS paid_back
FROM (
    SELECT
        sales_channel, sourced_month, age::INTEGER AS age_months,
        count(*) FILTER (close_age <= age) AS wins_to_date,
        coalesce(sum(payment * least(age - close_age, 12)) FILTER (close_age < age), 0)
            AS revenue_to_date,
        sum(total_cac) AS cohort_cac
    FROM
        (
            SELECT
                sales_channel, sourced_month, total_cac,
                predicted_sales_amount::DECIMAL(28, 2) * 0.05 + 500 AS payment,
                if(
                    won AND close_date IS NOT NULL,
                    greatest(date_diff('month', sourced_month, close_date), 0),
                    NULL
                ) AS close_age
            FROM wide_fact
            WHERE sourced_month IS NOT NULL
        ),
        range(24) a (age)
    GROUP BY ALL
)
