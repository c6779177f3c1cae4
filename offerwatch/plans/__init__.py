"""Jobs: operators wired to the feeds on storage, and multi-step runs that write tables."""
