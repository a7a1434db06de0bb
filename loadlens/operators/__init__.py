"""DataFrame operators over raw readings, hourly tables and feature frames."""
