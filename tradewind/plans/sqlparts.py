"""SQL fragments shared by the DuckDB statements that restate the jobs.

Each job module keeps, beside its code, a SQL statement computing the same
result over the landed tables registered as views under their own names. The
test suite runs those statements in DuckDB and compares them with Spark.
"""

# Issue instant of a market order: only YYYY-MM-DDTHH:MM:SSZ naming a real time.
ISSUED_AT_SQL = (r"CASE WHEN regexp_full_match(issued, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') "
                 r"THEN try_strptime(issued, '%Y-%m-%dT%H:%M:%SZ') END")


def exact_mean_3_sql(col: str) -> str:
    """Half-up mean to 3 decimals of non-NULL values, in integer arithmetic.

    Values are scaled to millionths, summed exactly as integers, and the mean
    in thousandths is floor((2*S + n*1000) / (2*n*1000)) for non-negative S.
    """
    scaled = f"CAST(CAST({col} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    n = f"COUNT({col})"
    return (f"CASE WHEN {n} > 0 THEN CAST((2 * SUM({scaled}) + {n} * 1000) // (2 * {n} * 1000) AS DOUBLE) / 1000 END")


ELIGIBLE_SELLS_SQL = f"""
SELECT *, {ISSUED_AT_SQL} AS issued_at
FROM market_orders
WHERE NOT is_buy_order AND volume_remain > 0 AND price IS NOT NULL
"""
