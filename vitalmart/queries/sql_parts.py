"""DuckDB SQL fragments shared by several queries."""


def to_decimal(expr: str) -> str:
    """Build SQL that casts a double to a decimal via its string representation."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(24, 9))"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Build SQL to divide decimals to two places (half away from zero); null if divisor is 0."""
    scaled_dividend = f"CAST(abs({dividend}) * 1000000000::HUGEINT AS HUGEINT)"
    scaled_divisor = f"CAST(abs({divisor}) * 1000000000::HUGEINT AS HUGEINT)"
    abs_hundredths = f"((200 * {scaled_dividend} + {scaled_divisor}) // nullif(2 * {scaled_divisor}, 0))"
    return (
        f"(CAST(sign({dividend}) * sign({divisor}) * {abs_hundredths} AS DOUBLE) / 100)"
    )


def rounded_mean(expr: str = "DataValue") -> str:
    """Build SQL for the mean, rounded to two places using exact decimal arithmetic."""
    return rounded_ratio(f"sum({to_decimal(expr)})", f"count({expr})")


def decimal_difference(current: str, previous: str) -> str:
    """Build SQL for ``current - previous`` using exact decimal arithmetic."""
    return f"CAST(CAST({to_decimal(current)} - {to_decimal(previous)} AS VARCHAR) AS DOUBLE)"


def percent_change(current: str, previous: str) -> str:
    """Build SQL for the percent change from ``previous``, rounded to two places."""
    return rounded_ratio(
        f"100 * ({to_decimal(current)} - {to_decimal(previous)})", to_decimal(previous)
    )


def pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation; null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def cast_field(field: str, dtype: str) -> str:
    """Build SQL to cast a CSV field; numbers not in plain decimal notation become null."""
    if dtype == "string":
        return field
    pattern = "[+-]?[0-9]+([.][0-9]+)?" if dtype == "double" else "[+-]?[0-9]+"
    trimmed = f"trim({field}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({trimmed} AS {dtype}), NULL)"


def split_lines(table: str) -> str:
    """Build SQL that parses each CSV line of an archived delivery into a ``Fields`` list."""
    return f"""
    SELECT *, list_transform(
        regexp_extract_all(
            if(LineNo = 1, ltrim(LineText, chr(65279)), LineText) || ',',
            '("(?:[^"]|"")*"|[^,]*),',
            1
        ),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
    ) AS Fields
    FROM {table}
    """


def area_values(mean_expr: str) -> str:
    """Build SQL that averages the 'Overall' values per area, question and year."""
    return f"""
    SELECT LocationID, Question, YearStart, {mean_expr} AS AreaValue
    FROM observations
    WHERE StratificationCategory1 = 'Overall' AND LocationID IS NOT NULL
        AND Question IS NOT NULL AND YearStart IS NOT NULL AND DataValue IS NOT NULL
    GROUP BY ALL
    """


AREA_VALUES = area_values("avg(DataValue)")
ROUNDED_AREA_VALUES = area_values(rounded_mean())

MISSING_PCT = rounded_ratio("100 * (count(*) - count(DataValue))", "count(*)")

IS_DEMOGRAPHIC = """(
    DataValue IS NOT NULL AND StratificationCategory1 IN ('Race/Ethnicity', 'Age', 'Gender')
)"""

IS_RISK = """(
    DataValue IS NOT NULL
    AND Topic IN ('Nutrition, Physical Activity, and Weight Status', 'Physical Activity')
    AND (contains(lower(Question), 'physical inactivity') OR contains(lower(Question), 'inactive'))
)"""

IS_CONDITION = """(
    DataValue IS NOT NULL
    AND Topic IN ('Diabetes', 'Cardiovascular Disease', 'Heart disease', 'Obesity')
)"""

MEASUREMENT_KEY = "YearStart, LocationID, DataSource, Question, StratificationCategory1, Stratification1"

HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in MEASUREMENT_KEY.split(", "))
