-- Leads with trimmed ids and lists, a repaired form date and predicted sales as a number.
SELECT * RENAME (
    first_sales_call_date AS first_sales_call_ts,
    first_text_sent_date AS first_text_sent_ts,
    first_meeting_booked_date AS first_meeting_booked_ts,
    last_sales_call_date AS last_sales_call_ts,
    last_sales_activity_date AS last_sales_activity_ts,
    last_sales_email_date AS last_sales_email_ts,
    predicted_sales AS predicted_sales_amount,
    marketplaces_used AS marketplaces_used_json,
    online_ordering_used AS online_ordering_used_json,
    cuisine_types AS cuisine_types_json
)
FROM (
    SELECT * REPLACE (
        trim(lead_id, ' ') AS lead_id,
        trim(converted_opportunity_id, ' ') AS converted_opportunity_id,
        [{{read_date}} FOR raw IN [form_submission_date]][1] AS form_submission_date,
        [{{read_money}} FOR raw IN [predicted_sales]][1] AS predicted_sales,
        trim(marketplaces_used, ' ') AS marketplaces_used,
        trim(online_ordering_used, ' ') AS online_ordering_used,
        trim(cuisine_types, ' ') AS cuisine_types
    )
    FROM leads
)
