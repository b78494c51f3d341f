"""Column functions, all independent of the session and system time zones."""
