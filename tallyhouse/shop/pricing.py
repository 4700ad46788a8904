"""The sales team's pricing rules, each with a scalar Python and a vectorized pandas implementation."""

import math

import numpy as np
import pandas as pd

# Exclusive upper bounds, checked in order. Amounts that match none fall into the top band.
AMOUNT_BANDS = {"Low": 200, "Medium": 400}
TOP_BAND = "High"

# Discount rates for completed orders, by shop country.
DISCOUNT_RATES = {"USA": 0.15, "UK": 0.10}
OTHER_DISCOUNT_RATE = 0.05


def _is_missing(amount: float | None) -> bool:
    return amount is None or math.isnan(amount)


def amount_band(amount: float | None) -> str | None:
    if _is_missing(amount):
        return None
    return next(
        (band for band, limit in AMOUNT_BANDS.items() if amount < limit), TOP_BAND
    )


def discount(
    amount: float | None, country: str | None, status: str | None
) -> float | None:
    if _is_missing(amount):
        return None
    return amount * (
        DISCOUNT_RATES.get(country, OTHER_DISCOUNT_RATE)
        if status == "completed"
        else 0.0
    )


def email_parts(email: str | None) -> tuple[str | None, str | None]:
    """Split on ``@`` and return the first two parts as username and domain, with ``None`` for missing parts."""
    username, domain, *_ = [*(email.split("@") if email else []), None, None]
    return username, domain


def amount_bands(amounts: pd.Series) -> pd.Series:
    bands = np.select(
        [amounts < limit for limit in AMOUNT_BANDS.values()],
        list(AMOUNT_BANDS),
        TOP_BAND,
    )
    return pd.Series(bands, amounts.index, object).where(amounts.notna(), None)


def discounts(
    amounts: pd.Series, countries: pd.Series, statuses: pd.Series
) -> pd.Series:
    rates = countries.map(DISCOUNT_RATES).astype(float).fillna(OTHER_DISCOUNT_RATE)
    discount_amounts = amounts * rates.where(statuses == "completed", 0.0)
    # An explicit null mask distinguishes a computed NaN from a missing amount.
    return pd.Series(
        pd.arrays.FloatingArray(discount_amounts.to_numpy(), amounts.isna().to_numpy())
    )


def emails_parts(emails: pd.Series) -> pd.DataFrame:
    return emails.mask(emails == "").str.extract(
        r"\A(?P<username>[^@]*)(?:@(?P<domain>[^@]*))?"
    )
