"""Code normalisation and domain classification as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subsystem codes and names of the interconnected grid.
SUBSYSTEM_NAMES = {"SE": "SUDESTE", "S": "SUL", "NE": "NORDESTE", "N": "NORTE"}

# Installed capacity per subsystem (MW) used for the stress ratio; others 30000.
SUBSYSTEM_CAPACITY_MW = {"SE": 50000.0, "S": 20000.0, "NE": 15000.0, "N": 5000.0}
DEFAULT_CAPACITY_MW = 30000.0

# Tariff flag names (case and spaces ignored) and their level 0..3.
TARIFF_LEVELS = {
    "verde": 0,
    "amarela": 1,
    "vermelhapatamar1": 2,
    "vermelhapatamar2": 3,
}

# Known flag names and spellings, without accents, white space and hyphens.
TARIFF_FLAGS = ("verde", "amarela", "vermelhapatamar1", "vermelhapatamar2", "vermelhap1", "vermelhap2", "escassez", "escassezhidrica")

# Energy sources counted as renewable in the generation mix.
RENEWABLE_SOURCES = ("hidraulica", "eolica", "solar")

# Accented letters and their plain forms, used to canonicalise source names.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subsystem_code(c) -> Column:
    """Subsystem code without spaces, upper case."""
    return F.upper(F.regexp_replace(col(c), r"\s", ""))


def trimmed_lower(c) -> Column:
    return F.lower(F.trim(col(c)))


def canonical_source(c) -> Column:
    """Energy source with outer spaces removed, lower case, accents removed; null -> unknown."""
    return F.coalesce(F.translate(trimmed_lower(c), ACCENTED, PLAIN), F.lit("unknown"))


def load_level(hour) -> Column:
    """Period of day by hour: 0-7 madrugada, 8-18 dia, 19-21 ponta, 22-23 noite."""
    h = col(hour)
    return (F.when(h <= 7, "madrugada").when(h <= 18, "dia")
            .when(h <= 21, "ponta").when(h <= 23, "noite"))


def day_period(hour) -> Column:
    """Period of day for error slices: dawn 0-5, morning 6-11, afternoon 12-17, evening 18-23."""
    h = col(hour)
    return (F.when(h < 6, "dawn").when(h < 12, "morning")
            .when(h < 18, "afternoon").otherwise("evening"))


def weekday_monday0(ts) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(col(ts))


def capacity_of(subsystem) -> Column:
    """Installed capacity of a subsystem code (literal map, no join)."""
    pairs = []
    for code, mw in SUBSYSTEM_CAPACITY_MW.items():
        pairs += [F.lit(code), F.lit(mw)]
    return F.coalesce(F.create_map(*pairs)[col(subsystem)], F.lit(DEFAULT_CAPACITY_MW))


def criticality(stress) -> Column:
    """Stress band: (0,.6] baixa, (.6,.8] normal, (.8,.9] atencao, (.9,1] critica, (1,2] emergencia."""
    s = col(stress)
    return (F.when((s > 0) & (s <= 0.6), "baixa")
            .when((s > 0.6) & (s <= 0.8), "normal")
            .when((s > 0.8) & (s <= 0.9), "atencao")
            .when((s > 0.9) & (s <= 1.0), "critica")
            .when((s > 1.0) & (s <= 2.0), "emergencia"))


def tariff_level(name) -> Column:
    """Flag level from its name with case and spaces ignored; unknown names null."""
    key = F.lower(F.regexp_replace(col(name), r"\s", ""))
    pairs = []
    for flag, level in TARIFF_LEVELS.items():
        pairs += [F.lit(flag), F.lit(level)]
    return F.create_map(*pairs)[key].cast("int")


def severity_rank(sev) -> Column:
    """Order of alert severities: critical 0, high 1, medium 2, others 3."""
    s = col(sev)
    return F.when(s == "critical", 0).when(s == "high", 1).when(s == "medium", 2).otherwise(3)


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3_600_000_000.0)


def seconds_between(later, earlier) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def parse_decimal(text) -> Column:
    """Number written with a decimal point or comma; anything else null."""
    t = F.trim(col(text))
    ok = t.rlike(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, F.regexp_replace(t, ",", ".").cast("double"))


def rule_list(*rules: tuple[str, Column]) -> Column:
    """Names of the broken rules, in the given order (empty when none)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())


# Bands and advice thresholds of the operating view.
LOAD_BANDS = ((80000.0, "very_high"), (70000.0, "high"))
PRICE_BANDS = ((300.0, "severe"), (200.0, "elevated"))
STRESS_ADVICE, PRICE_ADVICE = 0.8, 200.0
# Surcharge per 100 kWh by flag name (lower case) used where a flag has no value.
TARIFF_VALUES = {"verde": 0.0, "amarela": 2.989, "vermelha_1": 6.5, "vermelha_2": 9.795}


def load_band(load) -> Column:
    """> 80,000 very_high; > 70,000 high; else normal."""
    x = col(load)
    return F.when(x > LOAD_BANDS[0][0], LOAD_BANDS[0][1]).when(x > LOAD_BANDS[1][0], LOAD_BANDS[1][1]) \
        .otherwise("normal")


def price_band(price) -> Column:
    """> 300 severe; > 200 elevated; else normal."""
    x = col(price)
    return F.when(x > PRICE_BANDS[0][0], PRICE_BANDS[0][1]).when(x > PRICE_BANDS[1][0], PRICE_BANDS[1][1]) \
        .otherwise("normal")


def reservoir_label(level) -> Column:
    """Stored volume: > 50 normal, 20..50 low, < 20 critical."""
    x = col(level)
    return F.when(x > 50, "normal").when(x >= 20, "low").when(x < 20, "critical")


def gauge_band(value, maximum, low: float = 0.3, medium: float = 0.7) -> Column:
    """Share of the maximum: <= 30 % low, <= 70 % medium, else high."""
    share = F.try_divide(col(value), col(maximum))
    return F.when(share <= low, "low").when(share <= medium, "medium").otherwise("high")


def advice(stress, price, hour) -> Column:
    """Advice codes that hold: high stress, high price, evening peak."""
    return rule_list(("reduce_load", col(stress) > STRESS_ADVICE),
                     ("red_flag_likely", col(price) > PRICE_ADVICE),
                     ("peak_hours", col(hour).between(18, 21)))


def region_name(code) -> Column:
    """Subsystem name of a code (null for unknown codes)."""
    pairs = []
    for k, v in SUBSYSTEM_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[col(code)]


def tariff_value(flag_key) -> Column:
    """Surcharge per 100 kWh of a flag key (verde, amarela, vermelha_1, vermelha_2)."""
    pairs = []
    for k, v in TARIFF_VALUES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[F.lower(col(flag_key))]
