"""Column expressions for message keys and values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the message key, which is the producer's local timestamp.
KEY_FORMAT = "dd-MM-yyyy HH:mm:ss"

# Unicode whitespace, plus the four ASCII information separators.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def decode_text(data: str) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.expr(f"try_validate_utf8(CAST({data} AS STRING))")


def strip_whitespace(text: str) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(F.expr(text), F.lit(_WHITESPACE))


def format_time_key(timestamp: str) -> Column:
    """Format a TIMESTAMP_NTZ using `KEY_FORMAT`.

    Uses the CSV formatter because ``date_format`` converts through the session time zone, which
    shifts timestamps that fall in a daylight saving gap.
    """
    formatted = (
        f"to_csv(struct({timestamp}), map('timestampNTZFormat', '{KEY_FORMAT}'))"
    )
    return F.expr(f"IF({timestamp} IS NULL, NULL, {formatted})")


def parse_time_key(key: str) -> Column:
    """Parse a key as TIMESTAMP_NTZ; null unless it is valid and matches `KEY_FORMAT` exactly."""
    text = f"CAST({key} AS STRING)"
    pattern = r"\A(\d\d)-(\d\d)-(?!0000)(\d{4})( \d\d:\d\d:[0-5]\d)\z"
    iso = f"regexp_replace({text}, r'{pattern}', '$3-$2-$1$4')"
    return F.expr(
        f"IF({text} RLIKE r'{pattern}', try_cast({iso} AS TIMESTAMP_NTZ), NULL)"
    )


def local_processing_time() -> Column:
    """Return the local processing time of each row; ``localtimestamp()`` is fixed per query."""
    millis = "bigint(reflect('java.lang.System', 'currentTimeMillis'))"
    return F.expr(f"CAST(timestamp_millis({millis}) AS TIMESTAMP_NTZ)")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01')"
    )
