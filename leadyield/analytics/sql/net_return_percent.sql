-- What total_ltv leaves after total_cac, as a percentage of the latter.
100 * (total_ltv - total_cac)::DOUBLE / nullif(total_cac, 0)
