"""End-to-end plans: the star schema built from raw extracts, the report
queries over it, and the daily jobs that write the reports."""
