"""Column expressions that are independent of the session time zone and ANSI mode."""
