"""Building blocks of the DuckDB statements that state what the listing jobs return.

The statements are plain SQL over tables named ``listings``, ``price_requests`` and ``search_grid``;
the tests run them in DuckDB and compare the rows with the Spark jobs' output.
"""

RAW_COLUMNS = (
    "manufactor, Year, model, Hand, Gear, capacity_Engine, Engine_type, Prev_ownership, "
    "Curr_ownership, Area, City, Km, Test, Supply_score, Pic_num, Color, Price, Description"
)

NUMBER_RE = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
AS_OF_SQL = "TIMESTAMP '2024-08-01 12:00:00'"


def number_sql(c: str) -> str:
    """Comma-stripped text parsed as a double when it is a plain number, else NULL."""
    t = f"replace({c}, ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST(trim({t}) AS DOUBLE) END)"


def nan_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def test_date_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"
    )


def days_sql(ts: str) -> str:
    return f"CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us({ts})) / 86400000000.0) AS BIGINT)"


def draw_sql(seed: int, column: str, n: str, id_expr: str = "listing_id") -> str:
    """The seeded per-row draw of the sampled fills: md5 prefix of '<seed>:<column>:<id>' modulo n."""
    h = f"CAST(('0x' || substr(md5('{seed}:{column}:' || CAST({id_expr} AS VARCHAR)), 1, 15)) AS BIGINT)"
    return f"({h} % {n})"


DEDUP_CTE = f"dedup AS (SELECT min(listing_id) AS listing_id, {RAW_COLUMNS} FROM listings GROUP BY {RAW_COLUMNS})"

PARSED_CTE = (
    "parsed AS (SELECT listing_id, manufactor, Year, model, Hand, Gear, "
    f"{number_sql('capacity_Engine')} AS capacity_Engine, Engine_type, Prev_ownership, Curr_ownership, "
    f"Area, City, {number_sql('Km')} AS Km, Test, {test_date_sql('Test')} AS test_date, "
    f"{nan_sql('Supply_score')} AS Supply_score, {nan_sql('Pic_num')} AS Pic_num, Color, "
    f"{nan_sql('Price')} AS Price, Description FROM dedup)"
)

PARSED_WITH = f"WITH {DEDUP_CTE}, {PARSED_CTE}"


def mode_sql(c: str, table: str = "parsed") -> str:
    """Scalar subquery: most frequent non-null value of ``c``, ties to the smallest."""
    return f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


def sampled_fill_ctes(seed: int, columns: list[str], source: str = "parsed") -> str:
    """CTEs ``ranges_<c>`` and ``total_<c>``: cumulative level ranges of each sampled column."""
    parts = []
    for c in columns:
        parts.append(
            f"levels_{c} AS (SELECT {c} AS level, count(*) AS n FROM {source} WHERE {c} IS NOT NULL GROUP BY 1), "
            f"ranges_{c} AS (SELECT level, coalesce(sum(n) OVER (ORDER BY level ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND 1 PRECEDING), 0) AS lo, n FROM levels_{c}), "
            f"total_{c} AS (SELECT sum(n) AS t FROM levels_{c})"
        )
    return ", ".join(parts)


def sampled_fill_sql(seed: int, c: str, alias: str = "p") -> str:
    draw = draw_sql(seed, c, f"(SELECT t FROM total_{c})", id_expr=f"{alias}.listing_id")
    return f"coalesce({alias}.{c}, (SELECT level FROM ranges_{c} r WHERE {draw} >= r.lo AND {draw} < r.lo + r.n), 'Unknown')"


SAMPLED = ["Prev_ownership", "Curr_ownership", "Color"]
NUMERIC = ["Year", "Hand", "capacity_Engine", "Km", "Test_days", "Supply_score", "Pic_num"]
CATEGORY = ["manufactor", "model", "Gear", "Engine_type", "Prev_ownership", "Curr_ownership", "Area", "City", "Color"]


def _engine_mode_ctes() -> str:
    return (
        "etc AS (SELECT model, Engine_type, count(*) AS n FROM parsed WHERE model IS NOT NULL AND Engine_type IS NOT NULL "
        "GROUP BY 1, 2), et AS (SELECT model, first(Engine_type ORDER BY n DESC, Engine_type) AS mode FROM etc GROUP BY 1)"
    )


def _cleaned_with(seed: int = 42) -> str:
    fences = ", ".join(
        f"quantile_cont({c}, 0.15) AS q15_{c}, quantile_cont({c}, 0.85) AS q85_{c}" for c in NUMERIC
    )
    keep = " AND ".join(
        f"NOT coalesce(f.{c} < q.q15_{c} - 1.5 * (q.q85_{c} - q.q15_{c}) OR f.{c} > q.q85_{c} + 1.5 * (q.q85_{c} - q.q15_{c}), false)"
        for c in NUMERIC
    )
    return (
        f"{PARSED_WITH}, {sampled_fill_ctes(seed, SAMPLED)}, "
        f"gstats AS (SELECT {mode_sql('Gear')} AS gear, {mode_sql('Area')} AS area, "
        "(SELECT median(Pic_num) FROM parsed) AS pic, "
        "(SELECT test_date FROM parsed WHERE test_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS tmode), "
        "cap AS (SELECT manufactor, model, median(capacity_Engine) AS m FROM parsed "
        "WHERE manufactor IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2), "
        "kmy AS (SELECT Year, median(Km) AS m FROM parsed WHERE Year IS NOT NULL GROUP BY 1), "
        "sup AS (SELECT manufactor, median(Supply_score) AS m FROM parsed WHERE manufactor IS NOT NULL GROUP BY 1), "
        f"{_engine_mode_ctes()}, "
        "filled AS (SELECT p.listing_id, p.manufactor, p.Year, p.model, p.Hand, "
        "coalesce(p.Gear, g.gear, 'Unknown') AS Gear, "
        "CASE WHEN p.manufactor IS NULL OR p.model IS NULL THEN NULL ELSE coalesce(p.capacity_Engine, cap.m) END AS capacity_Engine, "
        "CASE WHEN p.model IS NULL THEN NULL ELSE coalesce(p.Engine_type, et.mode, 'Unknown') END AS Engine_type, "
        f"{sampled_fill_sql(seed, 'Prev_ownership')} AS Prev_ownership, "
        f"{sampled_fill_sql(seed, 'Curr_ownership')} AS Curr_ownership, "
        "coalesce(p.Area, g.area, 'Unknown') AS Area, p.City, "
        "CASE WHEN p.Year IS NULL THEN NULL ELSE coalesce(p.Km, kmy.m) END AS Km, "
        "CASE WHEN p.manufactor IS NULL THEN NULL ELSE coalesce(p.Supply_score, sup.m) END AS Supply_score, "
        "coalesce(p.Pic_num, g.pic) AS Pic_num, "
        f"{sampled_fill_sql(seed, 'Color')} AS Color, p.Price, p.Description, "
        f"{days_sql('coalesce(p.test_date, g.tmode, ' + AS_OF_SQL + ')')} AS Test_days "
        "FROM parsed p CROSS JOIN gstats g "
        "LEFT JOIN cap ON p.manufactor = cap.manufactor AND p.model = cap.model "
        "LEFT JOIN kmy ON p.Year = kmy.Year LEFT JOIN sup ON p.manufactor = sup.manufactor "
        "LEFT JOIN et ON p.model = et.model), "
        f"q AS (SELECT {fences} FROM filled), "
        f"cleaned AS (SELECT f.* FROM filled f CROSS JOIN q WHERE {keep})"
    )


# WITH-clause ending in ``cleaned``: the cleaned listings exactly as the cleaning job defines them.
CLEANED_WITH = _cleaned_with()
