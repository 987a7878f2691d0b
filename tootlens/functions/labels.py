"""Sentiment labels from a polarity score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dead band of the tracked-feed consumer; the dashboard labels by sign (band 0).
BANDED_THRESHOLD = 0.1
SIGN_THRESHOLD = 0.0


def label(polarity, threshold: float) -> Column:
    """'positive' above ``threshold``, 'negative' below ``-threshold``, else 'neutral'.

    The score is rounded to nine decimals first so that summation order cannot
    flip a label; null or NaN is neutral.
    """
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    r = F.round(p, 9)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit("neutral"))
        .when(r > threshold, F.lit("positive"))
        .when(r < -threshold, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def label_banded(polarity) -> Column:
    """Label with a dead band of 0.1 around zero."""
    return label(polarity, BANDED_THRESHOLD)


def label_sign(polarity) -> Column:
    """Label by the sign of the polarity."""
    return label(polarity, SIGN_THRESHOLD)


_TWO_60 = 1 << 60


def fixed2(x) -> Column:
    """``x`` with two decimals, rounding the exact binary value to nearest with
    ties to even (so 0.125 gives '0.12' and 0.165 gives '0.17'); the sign of a
    negative value, or of -0.0, is kept ('-0.00').

    For |x| >= 2**-8 the value times 2**60 is an integer, so the comparison with
    the rounding midpoint is done exactly in integer arithmetic; smaller values
    round to zero.  Values of 8 or more in magnitude fall back to Java's formatting.
    """
    x = F.col(x) if isinstance(x, str) else x
    a = F.abs(x)
    scaled = (a * float(_TWO_60)).cast("long").cast("decimal(38,0)")
    hundred = scaled * F.lit(100).cast("decimal(38,0)")
    q = (hundred / F.lit(_TWO_60).cast("decimal(38,0)")).cast("decimal(38,0)")
    # cast(decimal) rounds half up; step back when that overshot the floor.
    q = F.when(q * F.lit(_TWO_60).cast("decimal(38,0)") > hundred, q - 1).otherwise(q)
    rem2 = (hundred - q * F.lit(_TWO_60).cast("decimal(38,0)")) * 2
    cents = (
        F.when(rem2 > F.lit(_TWO_60).cast("decimal(38,0)"), q + 1)
        .when(rem2 < F.lit(_TWO_60).cast("decimal(38,0)"), q)
        .otherwise(q + F.pmod(q, F.lit(2)))
        .cast("long")
    )
    cents = F.when(a < 2.0**-8, F.lit(0).cast("long")).otherwise(cents)
    negative = (x < 0) | (x.cast("string") == "-0.0")
    body = F.concat(
        (cents / 100).cast("long").cast("string"), F.lit("."), F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0")
    )
    exact = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(a >= 8.0, F.format_string("%.2f", x)).otherwise(exact)


def format_report(account, text, label_col, polarity) -> Column:
    """One report line: account, a 60-character preview, the label and the
    polarity to two decimals.  A null account or text prints as 'None'."""

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    shown = F.coalesce(F.substring(c(text), 1, 60), F.lit("None"))
    return F.concat(
        F.lit("👤 "),
        F.coalesce(c(account), F.lit("None")),
        F.lit(" | 📝 "),
        shown,
        F.lit("... | 📊 Sentiment: "),
        c(label_col),
        F.lit(" ("),
        fixed2(polarity),
        F.lit(")"),
    )
