"""CO2e measures, stored as partial aggregates that can be merged across groups and loads."""

# Divide as doubles: decimal(36,18) division keeps only six places, rounding 0.0004 / 1000 to 0.
IMPLIED_FACTOR_EXPR = "try_divide(double(co2e), double(activity_value))"

# Column name -> (partial aggregate over estimates, merge function). The integer and fractional
# parts of CO2e are summed separately to keep sums exact in any order and to avoid overflow.
_AGG_SPECS = {
    "co2e_whole": ("sum(CAST(round(co2e) AS decimal(28,0)))", "sum"),
    "co2e_fraction": ("sum(co2e - round(co2e))", "sum"),
    "co2e_count": ("count(co2e)", "sum"),
    "min_co2e": ("min(co2e)", "min"),
    "max_co2e": ("max(co2e)", "max"),
    "factor_sum": (f"sum({IMPLIED_FACTOR_EXPR})", "sum"),
    "factor_count": ("count_if(co2e IS NOT NULL AND activity_value <> 0)", "sum"),
    "record_count": ("count(*)", "sum"),
}

PARTIAL_AGG_EXPRS = [
    f"{agg_expr} AS {name}" for name, (agg_expr, _) in _AGG_SPECS.items()
]
MERGE_AGG_EXPRS = [
    f"{merge_fn}({name}) AS {name}" for name, (_, merge_fn) in _AGG_SPECS.items()
]

MEAN_CO2E_EXPR = "try_divide(double(co2e_whole) + double(co2e_fraction), co2e_count)"
MEAN_FACTOR_EXPR = "try_divide(factor_sum, factor_count)"
