-- Channel, first touch, sourced day and month, and activity of each lead.
-- uses: described_leads
SELECT lead_id, sales_channel, outbound_activity_ts, sourced_date, sourced_month, activity_score
FROM described_leads
