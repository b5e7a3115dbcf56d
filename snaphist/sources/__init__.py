"""Source readers for tables, CSV files, ZIP archives, download pages, run logs and databases."""
