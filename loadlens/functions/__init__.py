"""Column expressions: time keys, local calendars, holidays and error metrics."""
