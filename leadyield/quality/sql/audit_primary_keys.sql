-- Null and repeated keys of the seven staged tables.
-- uses: stage_opportunities, stage_advertising, stage_salaries
-- uses: lead_cuisines, lead_marketplaces, lead_online_ordering
WITH key_lists (table_name, key_column, all_keys) AS (
    SELECT 'leads_stg', 'lead_id', list(lead_id) FROM stage_leads
    UNION ALL
    SELECT 'opportunities_stg', 'opportunity_id', list(opportunity_id) FROM stage_opportunities
    UNION ALL
    SELECT 'expenses_advertising_stg', 'month', list(month::VARCHAR) FROM stage_advertising
    UNION ALL
    SELECT 'expenses_salary_commissions_stg', 'month', list(month::VARCHAR) FROM stage_salaries
    UNION ALL
    SELECT 'lead_cuisines_stg', 'lead_cuisine_id', list(lead_cuisine_id) FROM lead_cuisines
    UNION ALL
    SELECT 'lead_marketplaces_stg', 'lead_marketplace_id', list(lead_marketplace_id)
    FROM lead_marketplaces
    UNION ALL
    SELECT 'lead_online_ordering_stg', 'lead_online_ordering_id', list(lead_online_ordering_id)
    FROM lead_online_ordering
)
SELECT
    table_name,
    key_column,
    coalesce(len(all_keys), 0) AS row_count,
    coalesce(len(all_keys) - list_count(all_keys), 0) AS null_key_rows,
    coalesce(len(repeats), 0) AS repeated_keys,
    coalesce(list_sum(repeats), 0)::BIGINT AS repeated_key_rows,
    null_key_rows + repeated_keys = 0 AS passed
FROM (
    SELECT *, [n FOR n IN map_values(list_histogram(all_keys)) IF n > 1] AS repeats FROM key_lists
)
