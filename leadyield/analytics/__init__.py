"""Analytics on the fact table and the deal change history."""
