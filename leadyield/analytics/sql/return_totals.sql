-- Leads, wins, value and cost of a group of wide fact rows "f".
count(*) AS lead_count,
count(*) FILTER (won) AS won_count,
sum(won_value) AS total_ltv,
sum(f.total_cac) AS total_cac
