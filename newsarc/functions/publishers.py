"""Publisher host names and their country suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def publisher_suffix(col: Column | str) -> Column:
    """Trailing run of ASCII letters of the host, case kept; ``''`` if there is none.

    ``a.co.uk`` gives ``uk``, ``A.DE`` gives ``DE``, ``a.de/`` and ``a.de `` give ``''``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([a-zA-Z]+)\z", 1)


def site_host(publisher: Column | str, url: Column | str) -> Column:
    """The host that a publisher's spelling names, else the host of ``url``; NULL if neither names one.

    Surrounding white space, letter case, the scheme and all that follows the host are left out, so ``A.DE``,
    ``a.de/`` and ``https://a.de`` are one host.
    """
    def host(col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        bare = F.lower(F.regexp_replace(c, r"^(?U)\s+|(?U)\s+\z", ""))
        found = F.regexp_replace(F.regexp_replace(bare, r"^https?://", ""), r"(?s)[/:?#].*", "")
        return F.when(found != "", found)

    return F.coalesce(host(publisher), host(url))


def host_suffixes(host: Column | str) -> Column:
    """The host and what is left of it after each dot: ``a.co.uk`` gives ``a.co.uk``, ``co.uk`` and ``uk``."""
    parts = F.split(F.col(host) if isinstance(host, str) else host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda first: F.array_join(F.slice(parts, first, F.size(parts)), "."))
