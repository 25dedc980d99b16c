"""Column expressions for parsing URLs that return null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an optional scheme and user info, then the host, an optional port, the path and the query.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^\s/?#:]*)(?::\d*)?([^\s?#]*)(\?[^\s#]*)?"
# Common second-level labels under country-code TLDs, as in "co.uk".
_REGISTRY_LABELS = "ac|co|com|edu|go|gov|ne|net|or|org"


def host(url: Column | str) -> Column:
    """Extract the lowercase host without its port or trailing dot, or null if there is no host."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def path(url: Column | str) -> Column:
    """Extract the path without repeated or trailing slashes. The root path becomes an empty string."""
    return F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 2), "/(?=/|$)", "")


def query(url: Column | str) -> Column:
    """Extract the query string including the leading ``?``, or an empty string if there is none."""
    return F.regexp_extract(url, _URL_PATTERN, 3)


def suffix(host_name: Column | str) -> Column:
    """Extract the top-level domain, or null for an IP address or single-label host."""
    return F.nullif(F.regexp_extract(host_name, r"\.([^.\d][^.\]]*)$", 1), F.lit(""))


def site(host_name: Column | str) -> Column:
    """Extract the host's registered domain. IP addresses and single-label hosts are returned unchanged."""
    has_registry_label = F.rlike(
        host_name, F.lit(rf"\.({_REGISTRY_LABELS})\.[a-z]{{2}}$")
    )
    last_three, last_two = (
        F.substring_index(host_name, ".", -num_labels) for num_labels in (3, 2)
    )
    return F.coalesce(
        F.when(has_registry_label, last_three).when(
            suffix(host_name).isNotNull(), last_two
        ),
        host_name,
    )
