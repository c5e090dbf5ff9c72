"""Local time and calendar arithmetic. All results are independent of the session time zone."""

LOCAL_OFFSET_HOURS = 7


def to_local_time(timestamp: str) -> str:
    """Shift a timestamp so that its UTC value equals the service's local wall-clock time."""
    return f"({timestamp} + INTERVAL {LOCAL_OFFSET_HOURS} HOURS)"


def local_day(timestamp: str) -> str:
    """Return the date of a timestamp in the service's time zone."""
    return f"date_from_unix_date(int(floor({_local_epoch_seconds(timestamp)} / 86400)))"


def local_hour(timestamp: str) -> str:
    """Return the hour (0 to 23) of a timestamp in the service's time zone."""
    return f"int(pmod({_local_epoch_seconds(timestamp)}, 86400) DIV 3600)"


def utc_day(timestamp: str) -> str:
    """Return the date of a timestamp in UTC."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def week_start(date_expr: str) -> str:
    """Truncate a date to the Monday on or before it."""
    return f"trunc({date_expr}, 'WEEK')"


def calendar_months_between(start: str, end: str) -> str:
    """Count the month boundaries between two dates; negative if ``end`` is earlier."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def _local_epoch_seconds(timestamp: str) -> str:
    return f"(unix_seconds({timestamp}) + {LOCAL_OFFSET_HOURS * 3600})"
