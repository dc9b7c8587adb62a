-- Return per channel and cuisine.
-- uses: wide_fact
SELECT *, {{net_return_percent}} AS net_return_rate
FROM (
    SELECT sales_channel, cuisine, {{return_totals}}
    FROM (SELECT *, unnest(if(cuisines = [], [NULL], cuisines)) AS cuisine FROM wide_fact) f
    WHERE reported
    GROUP BY ALL
)
