"""Jobs: the operators wired to stored tables, plus writers and incremental loads."""
