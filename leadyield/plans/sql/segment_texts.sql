-- Every measure of every segment as padded text. Rates are rounded in whole-number arithmetic.
-- uses: segment_totals
SELECT
    sales_channel, dimension, segment,
    counts[1] AS lead_total_count,
    counts[2] AS lead_connected_count,
    rates[1] AS lead_connected_rate,
    counts[3] AS lead_converted_count,
    rates[2] AS lead_converted_rate,
    counts[4] AS lost_count,
    counts[5] AS won_count,
    rates[3] AS won_rate,
    rates[4] AS lead_won_rate,
    counts[6] AS location_count,
    dollars[1] AS total_ltv,
    dollars[2] AS total_cac,
    dollars[3] AS total_return,
    lpad(if(abs(return_percent) > 99999, '#####', return_percent::VARCHAR) || '%', 7, ' ')
        AS return_rate
FROM (
    SELECT
        sales_channel, dimension, segment,
        [
            lpad(if(abs(n) > 999999999, '###,###,###', format('{:,}', n)), 12, ' ')
            FOR n IN [
                lead_total_count, lead_connected_count, lead_converted_count, lost_count,
                won_count, location_count
            ]
        ] AS counts,
        [
            lpad(if(n > 99, '##', n::VARCHAR) || '%', 4, ' ')
            FOR n IN [
                (200 * pair[1] + pair[2]) // nullif(2 * pair[2], 0)
                FOR pair IN [
                    [lead_connected_count, lead_total_count],
                    [lead_converted_count, lead_connected_count],
                    [won_count, lead_converted_count],
                    [won_count, lead_total_count]
                ]
            ]
        ] AS rates,
        [
            lpad(
                if(
                    abs(n) > 999999999,
                    '$###,###,###',
                    if(n < 0, '-$', '$') || format('{:,}', try_cast(abs(n) AS BIGINT))
                ),
                13,
                ' '
            )
            FOR n IN [round(total_ltv), round(total_cac), round(total_return)]
        ] AS dollars,
        sign(total_return) * (
            ((200 * abs(total_return) + abs(total_cac)) * 1000000)::HUGEINT
            // nullif((abs(total_cac) * 2000000)::HUGEINT, 0)
        ) * sign(total_cac) AS return_percent
    FROM segment_totals
)
