"""Column expressions for classifying and normalizing HTTP access log fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    ltrim,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# The HTTP methods that the proxy is expected to log.
ACCEPTED_METHODS = (
    "GET",
    "POST",
    "PUT",
    "DELETE",
    "PATCH",
    "HEAD",
    "OPTIONS",
    "CONNECT",
)

NOT_FOUND = 404
TOO_MANY_REQUESTS = 429

# Matches a full path segment that is numeric, or at least 16 hexadecimal digits and hyphens.
_ID_SEGMENT = r"(?<![^/])(?:[0-9]++|[0-9A-Fa-f-]{16,}+)(?![^/])"

# Client IP address patterns.
_IPV4 = r"\A(?:[0-9]{1,3}\.){3}[0-9]{1,3}\z"
_IPV6 = r"\A(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}\z"


def is_error() -> Column:
    """Check for a client or server error. Redirects are not errors, and a null status returns null."""
    return col("status_code") >= 400


def is_server_error() -> Column:
    return col("status_code") >= 500


def has_client() -> Column:
    """Return a filter for rows whose client IP is neither null nor empty."""
    return col("client_ip") != ""


def status_class() -> Column:
    """Classify the status code as ``1xx`` to ``5xx`` or ``other``; null for a null status."""
    status = col("status_code")
    label = concat((status / 100).cast("int").cast("string"), lit("xx"))
    return when(status.between(100, 599), label).when(status.isNotNull(), "other")


def strip_query_string() -> Column:
    """Return the request path without its query string."""
    return substring_index("path", "?", 1)


def normalize_route() -> Column:
    """Strip the query string and replace numeric, hexadecimal and UUID path segments with ``:id``."""
    return regexp_replace(strip_query_string(), _ID_SEGMENT, ":id")


def client_network() -> Column:
    """Return the client's network prefix: /24 for IPv4, at most /48 for IPv6, otherwise null."""
    address = col("client_ip")
    ipv6_prefix = substring_index(substring_index(address, "::", 1), ":", 3)
    ipv4_network = when(
        address.rlike(_IPV4), concat(substring_index(address, ".", 3), lit(".0"))
    )
    return ipv4_network.when(address.rlike(_IPV6), concat(ipv6_prefix, lit("::")))


def agent_product() -> Column:
    """Extract the first token of the user agent with ASCII letters lowercased; null if there is none."""
    token = substring_index(substring_index(ltrim("user_agent"), "/", 1), " ", 1)
    return when(token != "", translate(token, ascii_uppercase, ascii_lowercase))
