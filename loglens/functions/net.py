"""IPv4 address expressions.

A client address is valid only as four dot-separated parts of one to
three ASCII digits, each at most 255, with nothing around it.  Leading
zeros are allowed, so ``010.1.1.1`` is ``10.1.1.1``.  The numeric form is
``a*2^24 + b*2^16 + c*2^8 + d``, a bigint in ``0..4294967295``.

Validation is one anchored regular expression whose octet alternatives
only admit values up to 255, so each address is matched once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = "(?:25[0-5]|2[0-4][0-9]|[01][0-9][0-9]|[0-9]{1,2})"
IPV4_PATTERN = f"\\A{OCTET}\\.{OCTET}\\.{OCTET}\\.{OCTET}\\z"


def is_ipv4(ip: Column) -> Column:
    """True when ``ip`` is a well-formed dotted IPv4 address."""
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_num(ip: Column) -> Column:
    """The address as a bigint, or null when it is not a valid IPv4."""
    parts = F.split(ip, "\\.", -1)
    value = None
    for i, shift in enumerate((24, 16, 8, 0)):
        term = F.shiftleft(F.get(parts, i).try_cast("bigint"), shift)
        value = term if value is None else value + term
    return F.when(is_ipv4(ip), value)
