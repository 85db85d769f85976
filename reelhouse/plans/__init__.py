"""Named jobs over a folder of raw feeds: tables, reports, checks and refreshes."""
