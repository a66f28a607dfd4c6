"""Column functions for IP addresses and host names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# DNS response codes stored in place of a host name when an IP address does not resolve.
RESOLVER_ERRORS = ("SERVFAIL", "NXDOMAIN", "NOERROR")

# Top-level domains under which providers register at the third level, as in `example.co.uk`.
THREE_LABEL_DOMAINS = ("tr", "br", "uk", "cn")

MAX_DOMAIN_LENGTH = 30
MAX_IPV4_ADDRESS = 2**32 - 1

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def ip_number(ipnr: Column) -> Column:
    """Convert a dotted IPv4 address to an integer, or null if invalid.

    Octets with leading zeros are parsed as decimal.
    """
    number = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(ipnr, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("long")
    return F.when(
        ipnr.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"), number
    )


def host_or_ip(fqn: Column, ipnr: Column) -> Column:
    """Return a display name: the last two labels of a long host name, or the IP if unresolved."""
    last_two_labels = F.regexp_extract(fqn, r"\.([^.]+\.[^.]+)\.\z", 1)
    return (
        F.when(fqn.isin(*RESOLVER_ERRORS), ipnr)
        .when(last_two_labels != "", last_two_labels)
        .otherwise(fqn)
    )


def host_domain(fqn: Column) -> Column:
    """Extract the provider's domain from a host name, or use the full name if it has one label."""
    hostname = F.rtrim(fqn, F.lit("."))
    tld = F.substring_index(hostname, ".", -1)
    domain = (
        F.when(~hostname.contains("."), fqn)
        .when(tld.isin(*THREE_LABEL_DOMAINS), F.substring_index(hostname, ".", -3))
        .otherwise(F.substring_index(hostname, ".", -2))
    )
    return domain.substr(1, MAX_DOMAIN_LENGTH)
