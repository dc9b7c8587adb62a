-- Staged leads with everything that follows from their own row.
-- uses: stage_leads
SELECT
    *,
    if(form_submission_date IS NULL, 'Outbound', 'Inbound') AS sales_channel,
    CASE first_sales_call_ts < first_text_sent_ts
        WHEN true THEN first_sales_call_ts
        WHEN false THEN first_text_sent_ts
    END AS outbound_activity_ts,
    coalesce(form_submission_date, outbound_activity_ts::DATE) AS sourced_date,
    date_trunc('month', sourced_date)::DATE AS sourced_month,
    list_sum([0, sales_call_count, sales_text_count, sales_email_count])::BIGINT AS activity_score,
    list_unique(pieces[1])::INTEGER AS cuisine_types_count,
    list_unique(pieces[2])::INTEGER AS marketplaces_count,
    list_unique(pieces[3])::INTEGER AS online_ordering_count,
    if(pieces[2] IS NULL, 'None', if(marketplaces_count = 1, '1', '>1')) AS marketplaces_segment,
    if(pieces[3] IS NULL, 'None', if(online_ordering_count = 1, '1', '>1'))
        AS online_ordering_segment,
    CASE
        WHEN location_count IS NULL OR location_count NOT BETWEEN 1 AND 100 THEN '100+'
        WHEN location_count > 20 THEN '20-100'
        WHEN location_count > 5 THEN '5-20'
        WHEN location_count > 1 THEN '1-5'
        ELSE '1'
    END AS location_count_segment,
    (12 * (500 + 0.05 * predicted_sales_amount::DECIMAL(28, 2)))::DECIMAL(25, 4)
        AS annual_account_value,
    coalesce(list_distinct([nullif(trim(p, ' '), '') FOR p IN pieces[1]]), []) AS cuisines,
    coalesce(list_distinct([nullif(trim(p, ' '), '') FOR p IN pieces[2]]), []) AS marketplaces,
    coalesce(list_distinct([nullif(trim(p, ' '), '') FOR p IN pieces[3]]), []) AS ordering_tools
FROM (
    SELECT
        *,
        [
            string_split(translate(list_text, '[]''', ''), ',')
            FOR list_text IN [cuisine_types_json, marketplaces_used_json, online_ordering_used_json]
        ] AS pieces
    FROM stage_leads
)
