"""DuckDB reference queries for the loading, cleaning and profiling jobs."""

from flockmap.functions.text import FILE_NULL_TOKENS, NULL_TOKENS
from flockmap.queries.tables import FEATURES, RAW_COLUMNS
from flockmap.queries.tables_sql import IS_DENSE, SAMPLES, cells, select_list

_WITHOUT_NAN = select_list("if(isnan({0}), NULL, {0}) AS {0}")

_DATA_LINES = r"""(
    WITH lines AS (
        SELECT file_id, sep, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
               replace('("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', ',', sep) AS cell
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM raw_files)),
    split AS (
        SELECT *, if(regexp_full_match(line || sep, '(?:' || cell || ')+'),
                     [if(x LIKE '"%',
                         replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                             || regexp_replace(x, '^"(?:[^"]|"")*"', ''),
                         x) FOR x IN regexp_extract_all(line || sep, cell, 1)],
                     NULL) AS cells
        FROM lines WHERE line != '')
    SELECT file_id, line, cells, [lower(trim(x)) FOR x IN header] AS names
    FROM (SELECT *, first_value(cells) OVER file AS header FROM split
          WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
          QUALIFY row_number() OVER file > 1))"""

LOADED_ROWS = f"""
    SELECT DISTINCT {select_list(f"if({{0}} IN {FILE_NULL_TOKENS}, NULL, {{0}}) AS {{0}}", RAW_COLUMNS)}
    FROM (SELECT {select_list("cells[list_position(names, '{0}')] AS {0}", RAW_COLUMNS)}
          FROM {_DATA_LINES} WHERE len(cells) <= len(names))"""

REJECTED_LINES = f"""
    SELECT file_id, line,
           CASE WHEN cells IS NULL THEN 'unclosed quote'
                WHEN names IS NULL THEN 'unclosed quote in the header'
                ELSE 'surplus cells' END AS reason,
           count(*) AS n_copies
    FROM {_DATA_LINES} WHERE coalesce(len(cells) > len(names), true)
    GROUP BY ALL"""

COLUMN_TYPES = rf"""
    SELECT feature AS column_name, count(value) AS n_present,
           count(*) FILTER (
               regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(value AS DOUBLE))) AS n_numeric,
           if(n_present = n_numeric, 'double', 'string') AS inferred_type
    FROM {cells(f"({LOADED_ROWS})", RAW_COLUMNS)}
    GROUP BY feature"""

TEXTS_WITHOUT_CUSTOM_TOKENS = """
    SELECT sample_id, if(categorical1 IN ('NA', 'missing'), NULL, categorical1) AS categorical1,
           if(remark IN ('NA', 'missing'), NULL, remark) AS remark
    FROM samples"""

DISTINCT_ROWS = f"""
    SELECT *, count(*) AS n_copies
    FROM (SELECT * REPLACE (
              {_WITHOUT_NAN},
              if(categorical1 IN {NULL_TOKENS}, NULL, categorical1) AS categorical1,
              if(remark IN {NULL_TOKENS}, NULL, remark) AS remark)
          FROM samples)
    GROUP BY ALL"""

NUMERIC_FEATURES = (
    f"SELECT DISTINCT sample_id, categorical2, {_WITHOUT_NAN} FROM samples"
)

SAMPLE_METADATA = (
    "SELECT DISTINCT sample_id, outcome, site_id, collected_at, remark FROM samples"
)

DENSE_FEATURE_VALUES = (
    f"SELECT sample_id, feature, value FROM {cells(SAMPLES)} QUALIFY {IS_DENSE}"
)

ROWS_WITH_OUTCOME = "SELECT * FROM samples WHERE outcome IS NOT NULL"

_COLUMN_TYPES = {
    "sample_id": "bigint",
    "site_id": "bigint",
    "collected_at": "timestamp",
    "outcome": "int",
    "categorical1": "string",
    "categorical2": "int",
    "retested": "boolean",
    **dict.fromkeys(FEATURES, "double"),
    "remark": "string",
}
_AS_TEXT = f"""(
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE ({select_list("if({0} = 0, 0, {0}) AS {0}")}) FROM {SAMPLES}))"""
_PROFILE = f"""(
    SELECT feature, data_type, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           count(DISTINCT value) AS n_distinct
    FROM {cells(_AS_TEXT, list(_COLUMN_TYPES))}
    JOIN (VALUES {", ".join(map(str, _COLUMN_TYPES.items()))}) types(feature, data_type)
    USING (feature)
    GROUP BY ALL)"""

DATA_SUMMARY = f"""
    SELECT feature AS column_name, data_type,
           (count(*) OVER (PARTITION BY data_type))::INT AS n_of_type,
           n_missing, 100 * n_missing / n_rows AS pct_missing, n_rows AS n_samples,
           (count(*) OVER ())::INT AS n_columns, (sum(n_missing) OVER ())::BIGINT AS total_missing,
           (count(*) FILTER (n_missing > 0) OVER ())::INT AS n_gappy_columns
    FROM {_PROFILE}"""

MISSING_PATTERNS = f"""
    SELECT feature, n_missing, round_even(10000 * n_missing / n_rows, 0) / 100 AS pct_missing,
           data_type AS dtype, (row_number() OVER (ORDER BY n_missing DESC, feature))::INT AS place
    FROM {_PROFILE} WHERE n_missing > 0"""

COLUMN_KINDS = f"""
    SELECT feature AS column_name, n_distinct,
           if(n_distinct >= 10, 'numerical', 'categorical') AS kind
    FROM {_PROFILE}"""
