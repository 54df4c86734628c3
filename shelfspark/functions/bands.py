"""Column expressions for price band assignment, ordering and margin rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.numbers import column, decimal_literal
from shelfspark.policy import PriceBands


def band_for_price(price: Column | str, bands: PriceBands) -> Column:
    """Return the band for a price. Lower bounds are inclusive, and a null price maps to the highest band."""
    price = column(price)
    cases = [
        F.when(price < decimal_literal(edge), name)
        for edge, name in zip(bands.edges, bands.names)
    ]
    return F.coalesce(*cases, F.lit(bands.names[-1]))


def band_rank(band: Column | str, bands: PriceBands) -> Column:
    """Return a band's 1-based rank in ascending price order, or null for an unknown band."""
    band = column(band)
    return F.coalesce(
        *[F.when(band == name, rank) for rank, name in enumerate(bands.names, 1)]
    )


def band_name(rank: Column | str, bands: PriceBands) -> Column:
    """Return the band name for a rank produced by ``band_rank``."""
    return F.get(F.lit(list(bands.names)), column(rank) - 1)


def band_margin(band: Column | str, bands: PriceBands) -> Column:
    """Return a band's assumed margin rate as an exact decimal, or null for an unknown band."""
    band = column(band)
    return F.coalesce(
        *[
            F.when(band == name, decimal_literal(rate))
            for name, rate in zip(bands.names, bands.margins)
        ]
    )
