"""Text the fleet's users see: panel titles, report titles, alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.time import timestamp_text

# Separator between a panel's display name and its battery text; "電池残量"
# means "battery remaining".  Two spaces precede the value.
PANEL_TITLE_SEPARATOR = " : 電池残量:  "

REPORT_TITLE_PREFIX = "Sensor-"

# Alert subject templates ("しきい値" means "threshold"), filled with the
# sensor key, the threshold shown, the value and the time, in that order.
ACCEL_SUBJECT = "しきい値:{key} {threshold}を超える：{value} が {time} 検出されました"
HUMID_SUBJECT = "しきい値（Humid）{key} : {threshold}度を超える:{value} 度が {time} 検出されました"
TEMP_SUBJECT = "しきい値（Temp）{key} : {threshold}度を超える:{value} 度が {time} 検出されました"

# The fixed body of every alert message.
ALERT_BODY = "Values exceeding the standard values are detected."


def panel_title(display_name: Column, battery: Column) -> Column:
    """``<display name> : 電池残量:  <battery>``; a null battery prints as empty."""
    return F.concat(display_name, F.lit(PANEL_TITLE_SEPARATOR), F.coalesce(battery, F.lit("")))


def report_title(sensor_name: Column) -> Column:
    """``Sensor-<name>``, the heading of a report page."""
    return F.concat(F.lit(REPORT_TITLE_PREFIX), sensor_name)


def decimal_text(value: Column) -> Column:
    """A double as the shortest decimal text that reads back to it.

    Always positional (never an exponent) and with at least one digit after
    the point: 2.5, 20.0, 3.25, 0.0001, 10000000.0.
    """
    # Java 17 writes some doubles with more digits than they need; the fewest that
    # read back to the same number are the right ones.
    text = F.format_string("%.16E", value)
    for digits in (15, 14):
        shorter = F.format_string(f"%.{digits}E", value)
        text = F.when(shorter.cast("double") == value, shorter).otherwise(text)
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    # Digits of the mantissa with the point removed; the point sits after the
    # first digit (Java's scientific form), so the value is 0.d1d2... * 10^(exp+1).
    digits = F.regexp_replace(F.regexp_replace(unsigned, "[.]", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = exponent + 1
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    large_int = F.substring(padded, F.lit(1), point)
    large_frac = F.substring(padded, point + 1, F.lit(1 << 20))
    large = F.concat(large_int, F.lit("."),
                     F.when(large_frac == "", F.lit("0")).otherwise(large_frac))
    positional = F.when(point <= 0, small).otherwise(large)
    return F.when(value.isNotNull(), F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), positional))


def _template_pieces(template: str) -> list[str]:
    """The literal text around the four placeholders, in order."""
    pieces, rest = [], template
    for name in ("key", "threshold", "value", "time"):
        head, rest = rest.split("{" + name + "}", 1)
        pieces.append(head)
    pieces.append(rest)
    return pieces


def alert_subject(sensor_key: Column, shown_threshold: Column, value: Column, ts: Column) -> Column:
    """Fill the template chosen by the sensor key's suffix.

    All three templates take key, threshold, value and time in that order, so
    only their literal pieces depend on the suffix and each number is
    formatted once.
    """
    humid, temp = sensor_key.endswith("_humid"), sensor_key.endswith("_temp")
    literal = []
    for a, h, t in zip(_template_pieces(ACCEL_SUBJECT), _template_pieces(HUMID_SUBJECT),
                       _template_pieces(TEMP_SUBJECT)):
        literal.append(F.when(humid, F.lit(h)).when(temp, F.lit(t)).otherwise(F.lit(a)))
    filled = [sensor_key, decimal_text(shown_threshold), decimal_text(value), timestamp_text(ts)]
    parts = [literal[0]]
    for value_text, text_after in zip(filled, literal[1:]):
        parts += [value_text, text_after]
    return F.concat(*parts)


def stable_id(*cols: Column) -> Column:
    """A SHA-256 text id of the given values, the same on every run."""
    return F.sha2(F.concat_ws("\u001f", *[c.cast("string") for c in cols]), 256)
