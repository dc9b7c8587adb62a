-- The size of each table and view of the mart.
-- uses: lead_cuisines, lead_marketplaces, lead_online_ordering, view_rows
SELECT *
FROM (
    VALUES
        ('leads_stg', 'table', (SELECT count(*) FROM stage_leads), 19),
        ('opportunities_stg', 'table', (SELECT count(*) FROM stage_opportunities), 12),
        ('expenses_advertising_stg', 'table', (SELECT count(*) FROM stage_advertising), 3),
        ('expenses_salary_commissions_stg', 'table', (SELECT count(*) FROM stage_salaries), 5),
        ('lead_cuisines_stg', 'table', (SELECT count(*) FROM lead_cuisines), 3),
        ('lead_marketplaces_stg', 'table', (SELECT count(*) FROM lead_marketplaces), 3),
        ('lead_online_ordering_stg', 'table', (SELECT count(*) FROM lead_online_ordering), 3),
        ('f_lead_opportunity', 'table', (SELECT count(*) FROM wide_fact), 37)
) t (object_name, object_kind, row_count, column_count)
UNION ALL
SELECT name, 'view', (SELECT count(*) FROM view_rows WHERE view_name = name), width
FROM (
    VALUES
        ('channel_return_v', 10),
        ('location_count_return_v', 11),
        ('marketplaces_count_return_v', 11),
        ('online_ordering_return_v', 11)
) v (name, width)
