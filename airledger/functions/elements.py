"""Column expressions for parsing sensing element descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_material() -> Column:
    """Extract the material from a `description` like `In2O3_lot02`, normalizing case, padding and subscripts."""
    return F.expr(
        "translate(lower(trim(split_part(description, '_', 1))), '₀₁₂₃₄₅₆₇₈₉', '0123456789')"
    )
