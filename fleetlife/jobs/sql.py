"""SQL fragments for the jobs' reference queries.

A reference query defines its job's expected result in DuckDB's dialect and is not designed to
scale. The library never runs these queries; the tests compare each job's output against them.
"""

from collections.abc import Iterable

from fleetlife.operators.labels import RUL_CAP
from fleetlife.schema import MEASURES, derived_name

LABEL = f"CASE WHEN rul > {RUL_CAP} THEN {RUL_CAP} ELSE rul END"
RMSE = "sqrt(avg((prediction - label) ** 2))"
ROUNDED_SETTINGS = {
    "os_1": "round_even(os_1, 0) + 0e0",
    "os_2": "round_even(10 * os_2, 0) / 10 + 0e0",
    "os_3": "os_3 + 0e0",
}
REGIME = " || '-' || ".join(
    f"coalesce(({s})::VARCHAR, 'nan')" for s in ROUNDED_SETTINGS.values()
)


def format_columns(template: str, columns: Iterable[str]) -> str:
    """Format ``template`` for each column and join the results with commas.

    ``{c}`` is the column name; ``{z}`` and ``{roll}`` are its z-score and rolling mean columns.
    """
    return ", ".join(
        template.format(c=c, z=derived_name("z", c), roll=derived_name("roll", c))
        for c in columns
    )


def distinct(table: str) -> str:
    """Build a subquery that deduplicates ``table``."""
    return f"(SELECT DISTINCT * FROM {table})"


def labelled(table: str) -> str:
    """Build a subquery that adds life, rul and label to deduplicated run-to-failure readings."""
    return f"""(
        SELECT *, max(cycle) OVER (PARTITION BY unit_nr) AS life, life - cycle AS rul,
            {LABEL} AS label
        FROM {distinct(table)})"""


def labelled_splits(fleet: str) -> str:
    """Build a union of a fleet's train and test readings with split, life, rul and label."""
    return f"""(
        SELECT 'train' AS split, * FROM {labelled(f"{fleet}_train")}
        UNION ALL BY NAME
        SELECT 'test' AS split, t.*, max(cycle) OVER (PARTITION BY unit_nr) + rul_last AS life,
            life - cycle AS rul, {LABEL} AS label
        FROM {distinct(f"{fleet}_test")} t LEFT JOIN unit_truth USING (unit_nr))"""


def with_regime(rows: str) -> str:
    """Build a subquery that adds the regime key to ``rows``."""
    return f"(SELECT *, {REGIME} AS regime FROM {rows})"


def with_regime_zscores(rows: str, sensors: Iterable[str], how: str = "INNER") -> str:
    """Build a subquery that adds z-scores using the varied fleet's per-regime training statistics."""
    moments = "avg({c}) AS mean_{c}, CASE WHEN min({c}) < max({c}) THEN stddev({c}) END AS std_{c}"
    return f"""(
        SELECT r.*, seen, {format_columns("({c} - mean_{c}) / std_{c} AS {z}", sensors)}
        FROM {with_regime(rows)} r {how} JOIN (
            SELECT regime, true AS seen, {format_columns(moments, sensors)}
            FROM {with_regime(distinct("varied_train"))} GROUP BY regime) USING (regime))"""


def smoothed(rows: str, columns: Iterable[str], partition_by: str = "unit_nr") -> str:
    """Build a subquery that adds five-row rolling means of ``columns`` and the window's row count."""
    return f"""(
        SELECT *, count(*) OVER w AS n_window, {format_columns("avg({c}) OVER w AS {roll}", columns)}
        FROM {rows} WINDOW w AS (PARTITION BY {partition_by} ORDER BY cycle ROWS 4 PRECEDING))"""


def unpivot(rows: str, columns: Iterable[str], name_col: str) -> str:
    """Build a subquery that unpivots ``columns`` into ``name_col`` and ``x``, keeping nulls."""
    names = format_columns("'{c}'", columns)
    values = format_columns("{c}::DOUBLE", columns)
    return f"(SELECT *, unnest([{names}]) AS {name_col}, unnest([{values}]) AS x FROM {rows})"


def mean_rank(value: str, by: str) -> str:
    """Build an expression that ranks ``value`` within ``by``, averaging ties; nulls stay null."""
    return f"""CASE WHEN {value} IS NOT NULL THEN
        rank() OVER (PARTITION BY {by} ORDER BY {value} NULLS LAST)
        + (count(*) OVER (PARTITION BY {by}, {value}) - 1) / 2 END"""


def spearman(rows: str, target: str, by: str) -> str:
    """Build a subquery for each group's non-null pair count and rho of ``x`` and ``target``."""
    partition_by = f"{by}, (x IS NULL OR {target} IS NULL)"
    return f"""(
        SELECT {by}, count(rank_x + rank_y) AS n_pairs, nullif(corr(rank_x, rank_y), 'nan') AS rho
        FROM (
            SELECT {by}, {mean_rank("x", partition_by)} AS rank_x,
                {mean_rank(target, partition_by)} AS rank_y
            FROM {rows})
        GROUP BY {by})"""


def histogram(rows: str, by: str, count_col: str) -> str:
    """Build a query that counts ``x`` in 50 equal-width bins per group, as ``count_col``."""
    return f"""
        WITH present AS (SELECT {by}, x FROM {rows} WHERE x IS NOT NULL),
        ranges AS (
            SELECT {by}, CASE WHEN min(x) = max(x) THEN 5e-1 ELSE 0 END AS margin,
                min(x) - margin AS lo, max(x) + margin AS hi
            FROM present GROUP BY {by}),
        counts AS (
            SELECT {by}, least(floor(50 * (x - lo) / (hi - lo)), 49)::INT AS bin_nr, count(*) AS n
            FROM present JOIN ranges USING ({by}) GROUP BY ALL)
        SELECT {by}, bin_nr, lo + bin_nr * (hi - lo) / 50 AS bin_low,
            lo + (bin_nr + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS {count_col}
        FROM (SELECT *, unnest(range(50))::INT AS bin_nr FROM ranges)
        LEFT JOIN counts USING ({by}, bin_nr)"""


def split_lines(lines: str) -> str:
    """Build a subquery that splits lines into fields and parses the unit and cycle of readings."""
    return rf"""(
        SELECT *, regexp_extract_all(coalesce(line, ''), '[^ \t\r\n]+') AS fields,
            regexp_full_match(concat(fields[1], ' ', fields[2]), '[0-9]{{1,18}} [0-9]{{1,18}}')
                AS is_reading,
            CASE WHEN is_reading THEN TRY_CAST(fields[1] AS BIGINT) END AS unit_nr,
            CASE WHEN is_reading THEN TRY_CAST(fields[2] AS BIGINT) END AS cycle
        FROM {lines})"""


def parse_readings(lines: str) -> str:
    """Build a subquery that parses typed readings, keeping the last per file, unit and cycle."""
    measures = ", ".join(
        f"numbers[{index}] AS {name}" for index, name in enumerate(MEASURES, start=3)
    )
    return rf"""(
        SELECT delivery_id, split, unit_nr, cycle, line_nr, {measures}
        FROM (
            SELECT *, [
                CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END
                FOR f IN fields] AS numbers
            FROM {split_lines(lines)} WHERE is_reading)
        QUALIFY line_nr = max(line_nr) OVER (PARTITION BY delivery_id, split, unit_nr, cycle))"""


LATEST_MESSAGES = """(
    SELECT * FROM live_readings WHERE unit_nr IS NOT NULL AND cycle IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unit_nr, cycle ORDER BY received_at DESC, message_id DESC) = 1)"""
