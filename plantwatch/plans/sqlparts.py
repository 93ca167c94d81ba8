"""Shared pieces of the result SQL that the tests run in DuckDB.

Each job module keeps, beside its job, the SQL that states what the job
returns over the landed tables (registered as views under their names).
The tests run that SQL in DuckDB and compare it with the Spark result.
"""


def risk_level_sql(score: str) -> str:
    return (f"CASE WHEN {score} >= 80 THEN 'LOW' WHEN {score} >= 50 THEN 'MEDIUM' "
            f"WHEN {score} >= 20 THEN 'HIGH' ELSE 'CRITICAL' END")


def breach_map_sql(fmt: str) -> str:
    """MAP literal of the five breach categories; ``fmt`` formats each category."""
    cats = ["temperature", "humidity", "noise", "light", "vibration"]
    return "MAP {" + ", ".join(f"'{c}': CAST({fmt.format(c)} AS BIGINT)" for c in cats) + "}"


def round_half_up_sql(expr: str, digits: int) -> str:
    scale = 10.0 ** digits
    return f"(floor(({expr}) * {scale} + 0.5) / {scale})"


def with_ctes(*ctes: tuple[str, str], body: str, recursive: bool = False) -> str:
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes) + "\n" + body
