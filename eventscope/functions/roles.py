"""Who sent a chat message, from the sender's app type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COURIER = "Courier"
CUSTOMER = "Customer"


def sender_role(app_type: Column | str, other=None) -> Column:
    """'Courier' or 'Customer' by a case-sensitive prefix of the app type.

    Any other sender, including a NULL one, gets ``other`` (NULL by default).
    The prefix is tested on the text as stored: ``'courier ios'`` and
    ``' Courier iOS'`` have no role.
    """
    c = F.col(app_type) if isinstance(app_type, str) else app_type
    return (
        F.when(c.startswith(COURIER), F.lit(COURIER))
        .when(c.startswith(CUSTOMER), F.lit(CUSTOMER))
        .otherwise(F.lit(other).cast("string"))
    )
