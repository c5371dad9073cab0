"""Apply the two change feeds to stored tables and report on the resulting changes."""
