"""Text expressions used by the cleaners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def domain_of_email(email: Column | str) -> Column:
    """The text after the first ``@`` up to the next ``@`` or the end.

    ``a@b.c`` gives ``b.c``, ``a@b@c`` gives ``b``, ``a@`` gives the empty
    string, text without ``@`` and NULL give NULL.  Case and blanks are kept.
    ``get`` returns NULL for a missing piece instead of failing under ANSI mode.
    """
    e = F.col(email) if isinstance(email, str) else email
    return F.get(F.split(e, "@"), 1)


def joined_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL parts are skipped with
    their space, so two NULLs give the empty string."""
    return F.concat_ws(" ", first, last)


# Rows as JSON text keep their NULLs and the microseconds of timestamps.
WHOLE_ROW_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
