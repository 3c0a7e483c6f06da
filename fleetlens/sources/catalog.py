"""The error catalog: code, hex text, name, description, action and help URL.

The catalog is maintained by hand and drifts: some hex texts disagree with
their numeric code, and some codes lie outside the 32-bit range, where no
device-reported (32-bit) code can match them. Joins use the numeric code as
supplied; displayed hex is always derived from the code itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.codes import error_hex, has_text, in_int_range


def load_error_catalog(error_catalog: DataFrame) -> DataFrame:
    """One row per catalog entry with its derived hex and consistency flags.

    Columns: ``error_code, code_hex, catalog_hex, hex_matches, in_int_range,
    has_url``.
    """
    code_hex = error_hex(F.col("error_code"))
    return error_catalog.select(
        "error_code",
        code_hex.alias("code_hex"),
        F.col("error_hex").alias("catalog_hex"),
        F.coalesce(F.upper(F.trim("error_hex")) == F.upper(code_hex), F.lit(False)).alias("hex_matches"),
        in_int_range(F.col("error_code")).alias("in_int_range"),
        has_text(F.col("error_url")).alias("has_url"),
    )


def catalog_mismatches(error_catalog: DataFrame) -> DataFrame:
    """Catalog rows whose hex text disagrees with their numeric code."""
    return load_error_catalog(error_catalog).where(~F.col("hex_matches"))
