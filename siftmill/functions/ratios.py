"""SQL expressions for count ratios that round consistently at any table size."""


def percent(part: str, total: str) -> str:
    """Return ``100 * part / total`` to two decimal places, or null unless ``total`` is positive.

    Rounds half away from zero using integer arithmetic. In floating point, a tie such as 201 of
    20,000 evaluates to just below 1.005 and rounds down.
    """
    part = f"CAST({part} AS decimal(20,0))"
    total = f"CAST({total} AS decimal(20,0))"
    basis_points = (
        f"(20000 * {part} + IF({part} < 0, -{total}, {total})) div (2 * {total})"
    )
    return f"IF({total} > 0, ({basis_points}) / 100, NULL)"
