"""Column functions for HTTP methods, status codes, paths and referrers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower

# One-letter codes used to store HTTP methods.
METHOD_CODES = {"GET": "G", "POST": "P", "HEAD": "H", "PUT": "p", "OPTIONS": "O"}

# Placeholder values that clients send when there is no referrer.
NO_REFERRER = ("-", "(null)")


def method_code(verb: Column) -> Column:
    """Map an HTTP method (case-sensitive) to its stored code, or null if unsupported."""
    return F.coalesce(
        *(F.when(verb == name, code) for name, code in METHOD_CODES.items())
    )


def is_ok(status: Column) -> Column:
    """Return whether the status is 200 (OK) or 304 (Not Modified)."""
    return status.isin(200, 304)


def is_error(status: Column) -> Column:
    """Return whether the status is a client or server error."""
    return status >= 400


def strip_query_string(path: Column) -> Column:
    """Remove the query string from a path."""
    return F.substring_index(path, "?", 1)


def referrer_host(referrer: Column) -> Column:
    """Extract the lowercase host from an HTTP(S) URL, or an empty string for any other text."""
    return ascii_lower(F.regexp_extract(referrer, r"(?i)\Ahttps?://([^/?#:]*)", 1))


def directories_of(page: Column) -> Column:
    """Return all prefixes of a page path that end in a slash, shortest first."""
    slash_count = F.size(F.split(page, "/")) - 1

    def get_prefix(depth: Column) -> Column:
        return F.concat(
            F.call_function("substring_index", page, F.lit("/"), depth), F.lit("/")
        )

    return F.when(
        slash_count > 0, F.transform(F.sequence(F.lit(1), slash_count), get_prefix)
    )


def search_term(referrer: Column) -> Column:
    """Extract the URL-decoded, normalised value of a referrer's first ``q=`` parameter.

    Returns null if the parameter is missing, blank or contains malformed percent-encoding.
    """
    encoded = F.regexp_extract(referrer, r"\A[^?#]*\?(?:[^#]*?&)??q=([^&#]*)", 1)
    decoded = F.when(~encoded.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(encoded))
    normalized = ascii_lower(F.trim(F.regexp_replace(decoded, " +", " ")))
    return F.regexp_substr(normalized, F.lit("(?s).+"))
