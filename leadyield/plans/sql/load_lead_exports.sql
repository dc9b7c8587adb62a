-- The accepted export lines as typed raw leads.
-- uses: judged_export_lines
SELECT
    line_id,
    file_name,
    f[1] AS lead_id,
    f[2] AS converted_opportunity_id,
    f[3] AS form_submission_date,
    f[4]::BIGINT AS sales_call_count,
    f[5]::BIGINT AS sales_text_count,
    f[6]::BIGINT AS sales_email_count,
    f[7]::TIMESTAMP AS first_sales_call_date,
    f[8]::TIMESTAMP AS first_text_sent_date,
    f[9]::TIMESTAMP AS first_meeting_booked_date,
    f[10]::TIMESTAMP AS last_sales_call_date,
    f[11]::TIMESTAMP AS last_sales_activity_date,
    f[12]::TIMESTAMP AS last_sales_email_date,
    f[13] AS predicted_sales,
    f[14] AS marketplaces_used,
    f[15] AS online_ordering_used,
    f[16] AS cuisine_types,
    f[17]::BIGINT AS location_count,
    f[18]::BOOLEAN AS connected_with_decision_maker,
    f[19] AS status
FROM judged_export_lines
WHERE outcome = 'accepted'
