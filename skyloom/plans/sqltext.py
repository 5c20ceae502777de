"""Pieces of plain SQL (DuckDB dialect) used by the statements beside each job."""


def norm_date(col: str) -> str:
    """SQL for a lenient yyyy-M-d date written yyyy-MM-dd, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN strftime(try_strptime({col}, '%Y-%m-%d'), '%Y-%m-%d') END)")


def strict_date_ok(col: str) -> str:
    """SQL that is true for a real zero-padded yyyy-MM-dd date."""
    return (f"coalesce(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL, false)")


def local_hour(col: str) -> str:
    """SQL hour of a yyyy-MM-dd HH:mm[:ss] text, NULL when unreadable."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
            f"THEN hour(TRY_CAST({col} AS TIMESTAMP)) END)")


def slot_series(measure: str) -> str:
    """SQL of the per-slot mean series of one measure, with plain-clock hours t."""
    d = norm_date("source_date")
    return f"""
    SELECT city_id, date, hour, avg(v) AS value,
           CAST(date_diff('day', DATE '1970-01-01', CAST(date AS DATE)) * 24 + hour AS BIGINT) AS t
    FROM (SELECT city_id, {d} AS date, hour, {measure} AS v FROM observations) s
    WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23 AND v IS NOT NULL
    GROUP BY city_id, date, hour"""
