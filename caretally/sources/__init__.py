"""Input tables, landed CSV extracts and the table store."""
