"""Column expressions shared by the feed jobs: every helper takes and returns a Column."""
