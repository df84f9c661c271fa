"""Time buckets that do not depend on the session's time zone."""


def epoch_minutes_sql(timestamp: str) -> str:
    """Return a SQL expression that converts a timezone-naive timestamp to minutes since the Unix epoch."""
    return f"(unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"
