"""Column helpers for the structured text columns: handset brand, app version, amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.clock import WHITE_SPACE

# Brand prefixes kept as they are when a model token starts with them.
BRAND_PREFIXES = ["IPHONE", "OPPO", "VIVO", "GN"]


def device_brand(model: Column) -> Column:
    """Cleaned handset brand of a model text such as 'OPPO R9' or 'MIX 2'.

    Null becomes 'Nan'. Otherwise the token before the first space, '-' or '_'
    (possibly empty) is mapped case-sensitively: the IPHONE, OPPO, VIVO and GN
    prefixes give the prefix; an MI prefix or exactly XIAOMI gives MI; exactly M,
    an MX prefix or M followed by a digit gives MEIZU; anything else is kept.
    """
    token = F.regexp_extract(model, r"^[^ _-]*", 0)
    brand = F.when(token.startswith("IPHONE"), F.lit("IPHONE"))
    for prefix in BRAND_PREFIXES[1:]:
        brand = brand.when(token.startswith(prefix), F.lit(prefix))
    brand = (brand.when(token.startswith("MI") | (token == "XIAOMI"), F.lit("MI"))
             .when((token == "M") | token.startswith("MX") | token.rlike("^M[0-9]"), F.lit("MEIZU"))
             .otherwise(token))
    return F.when(model.isNull(), F.lit("Nan")).otherwise(brand)


def version_part(version: Column, n: int = 1) -> Column:
    """n-th dotted component of an app version as an integer.

    The component is trimmed; anything that is not all digits (or a null
    version) gives null. '7.0.5-rc1' has major 7, 'beta' none.
    """
    part = F.btrim(F.split_part(version, F.lit("."), F.lit(n)), F.lit(WHITE_SPACE))
    return F.when(part.rlike("^[0-9]+$"), part.try_cast("int"))


def amount_text(amount: Column) -> Column:
    """An amount as text: its shortest round-trip decimal without an exponent, e.g. 100.0 or 0.0005."""
    text = amount.cast("string")

    def part(place: int) -> Column:
        return F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", place)

    exponent = part(4).cast("int")
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(text.contains("E"), F.concat(part(1), F.when(exponent < 0, small).otherwise(large))).otherwise(text)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is null or zero (never infinity or NaN)."""
    return F.when(den != 0, num / den)
