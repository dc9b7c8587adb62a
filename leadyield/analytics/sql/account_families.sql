-- Each account with all accounts that it can reach through shared deals.
WITH RECURSIVE
    members AS (
        SELECT nullif(trim(opportunity_id, ' '), '') AS deal, account_id FROM opportunities
        UNION
        SELECT nullif(trim(opportunity_id, ' '), ''), account_id FROM opportunity_changes
    ),
    reach AS (
        SELECT account_id, account_id AS kin FROM members WHERE account_id IS NOT NULL
        UNION
        SELECT r.account_id, b.account_id
        FROM reach r
        JOIN members a ON a.account_id = r.kin
        JOIN members b ON b.deal = a.deal
    )
SELECT account_id, min(kin) AS family_id, count(kin) AS family_size FROM reach GROUP BY account_id
