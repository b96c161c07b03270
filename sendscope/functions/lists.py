"""Column expressions for mailing lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_mailing_list() -> Column:
    """Return an empty mailing list array."""
    return F.array().cast("array<bigint>")


def list_length(members: Column | str = "mailing_list") -> Column:
    """Return the number of entries, including nulls and duplicates, or 0 for a null list."""
    return F.coalesce(F.array_size(members), F.lit(0)).cast("long")


def audience(members: Column | str = "mailing_list") -> Column:
    """Return the distinct non-null members, or an empty array for a null list."""
    return F.array_except(
        F.coalesce(members, empty_mailing_list()), F.array(F.lit(None).cast("long"))
    )


def list_as_text(members: Column | str = "mailing_list") -> Column:
    """Format the list as a comma-separated string, rendering null entries as ``null``."""
    members_col = F.col(members) if isinstance(members, str) else members
    return F.array_join(members_col.cast("array<string>"), ",", "null")
