"""Data quality audits of the raw tables, the mart and known flaws in the standard rules."""
