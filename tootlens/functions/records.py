"""Field-level conversions of a status into the rich and compact records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, TimestampType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_names(tags) -> Column:
    """Names of an array of tag objects, in order; a null element or name gives
    a null entry and a null list gives an empty list."""
    tags = _col(tags)
    return F.coalesce(F.transform(tags, lambda t: t["name"]), F.array().cast(ArrayType(StringType())))


def normalize_language(language) -> Column:
    """Lower-cased language code with null as ''; nothing is trimmed or mapped."""
    return F.lower(F.coalesce(_col(language), F.lit("")))


def reblog_flag(reblog) -> Column:
    """True when the boosted post (JSON text) is present and not an empty object."""
    reblog = _col(reblog)
    return F.coalesce(reblog.isNotNull() & (F.regexp_replace(reblog, r"\s", "") != "{}"), F.lit(False))


def sensitive_flag(sensitive) -> Column:
    """Sensitive marker with null as false."""
    return F.coalesce(_col(sensitive), F.lit(False))


def message_key(post_id) -> Column:
    """UTF-8 bytes of the post id; null stays null."""
    return F.encode(_col(post_id).cast("string"), "UTF-8")


# ISO-8601 date-time: 'T' (or a space) between date and time, seconds and
# fraction optional, then 'Z' or a numeric offset.
_ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}(?::?\d{2})?)$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_instant(text, dates: bool = True) -> Column:
    """Read an ISO-8601 date-time with 'Z' or an offset, or (when ``dates``) a
    bare date at midnight UTC, as a timestamp.  Anything else gives null.

    The result does not depend on the session time zone: the zone is always
    taken from the text.
    """
    text = _col(text)

    def m(i):
        return F.regexp_extract(text, _ISO_DATETIME, i)

    hms = m(2)
    hms = F.when(F.length(hms) == 5, F.concat(hms, F.lit(":00"))).otherwise(hms)
    zone = m(3)
    zone = (
        F.when(zone == "Z", F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    normalized = F.concat(m(1), F.lit("T"), hms, zone)
    pattern = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
    from_datetime = F.try_to_timestamp(normalized, F.lit(pattern))
    from_date = F.try_to_timestamp(F.concat(text, F.lit("T00:00:00+00:00")), F.lit(pattern))
    parsed = F.when(text.rlike(_ISO_DATETIME), from_datetime)
    if dates:
        parsed = parsed.when(text.rlike(_ISO_DATE), from_date)
    return parsed.cast(TimestampType())


def parse_datetime(text) -> Column:
    """Read an ISO-8601 date-time with 'Z' or an offset (a bare date is not one)."""
    return parse_instant(text, dates=False)


def _utc_text(ts: Column, separator: str) -> Column:
    # Seconds are added to a time without a zone, so the session's zone plays no part.
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    seconds = ((F.unix_micros(ts) - micros) / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall = (epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)).cast("string")
    fraction = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.substring(wall, 1, 10), F.lit(separator), F.substring(wall, 12, 8), fraction, F.lit("+00:00"))


def rich_time(created_at) -> Column:
    """Creation time as the rich record writes it ('2026-03-05 10:22:31.123000+00:00').
    Null or unreadable input gives the text 'None'."""
    ts = parse_instant(created_at)
    return F.coalesce(_utc_text(ts, " "), F.lit("None"))


def compact_time(created_at) -> Column:
    """Creation time as the compact record writes it ('2026-03-05T10:22:31.123000+00:00').
    Null or unreadable input gives null."""
    return _utc_text(parse_instant(created_at), "T")
