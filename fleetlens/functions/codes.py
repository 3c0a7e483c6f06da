"""Display forms of error codes and deployment states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_32_BITS = 0xFFFFFFFF

# Enforcement messages that mean the deployment failed on the device.
FAILED_MESSAGES = (6, 9)


def error_hex(code: Column) -> Column:
    """'0x' and the upper-case hex of the code's low 32 bits, no padding."""
    return F.concat(F.lit("0x"), F.upper(F.hex(code.cast("bigint").bitwiseAND(F.lit(LOW_32_BITS)))))


def search_url(code: Column, engine: str = "https://duckduckgo.com/?q=") -> Column:
    """A web search for the code's hex text, for codes that the error catalog doesn't explain; NULL for no error."""
    return F.when(code != 0, F.concat(F.lit(engine + "windows+update+error+"), error_hex(code)))


def in_int_range(code: Column) -> Column:
    """Whether the code fits a signed 32-bit integer."""
    return code.between(-(2**31), 2**31 - 1)


def has_text(value: Column) -> Column:
    """True when the value is neither NULL nor blank."""
    return F.coalesce(F.length(F.trim(value)) > 0, F.lit(False))


def deployment_state(is_compliant: Column, message_id: Column) -> Column:
    """Compliance state of one deployment on one device.

    'Compliant' and 'Unknown' follow the compliance flag; a non-compliant
    deployment is 'Failed' on a failure message and 'Pending' on any other
    message. Non-compliant with message 0 or none has no state (NULL).
    """
    return (
        F.when(is_compliant, "Compliant")
        .when(is_compliant.isNull(), "Unknown")
        .when(message_id.isin(*FAILED_MESSAGES), "Failed")
        .when(message_id.isNotNull() & (message_id != 0), "Pending")
    )


def yes_no(flag: Column) -> Column:
    """'Yes' for true, 'No' for false or NULL."""
    return F.when(flag, "Yes").otherwise("No")
