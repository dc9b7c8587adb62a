-- The winning version of each lead.
-- uses: stage_leads
SELECT *, count(*) OVER (PARTITION BY lead_id) AS version_count
FROM stage_leads
WHERE lead_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY lead_id
    ORDER BY
        last_sales_activity_ts DESC, last_sales_call_ts DESC, converted_opportunity_id DESC,
        form_submission_date DESC, sales_call_count DESC, sales_text_count DESC,
        sales_email_count DESC, first_sales_call_ts DESC, first_text_sent_ts DESC,
        first_meeting_booked_ts DESC, last_sales_email_ts DESC, predicted_sales_amount DESC,
        marketplaces_used_json DESC, online_ordering_used_json DESC, cuisine_types_json DESC,
        location_count DESC, connected_with_decision_maker DESC, status DESC
) = 1
