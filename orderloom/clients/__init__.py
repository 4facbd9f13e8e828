"""Client entity resolution across renames, address changes and misspellings."""
