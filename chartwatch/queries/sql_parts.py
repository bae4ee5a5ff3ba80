"""Common table expressions shared by the DuckDB reference queries.

They reimplement the logic as simply as possible without using any library code, so they provide
an independent check of the Spark results.
"""

WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10)"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
CLASS_NAMES = """[
    'Normal', 'Cyclic', 'Increasing Trend', 'Decreasing Trend', 'Upward Shift', 'Downward Shift'
]"""
KEY_FORMAT = "'%d-%m-%Y %H:%M:%S'"
KEY = "try(decode(msg_key))"
VALUE = "try(decode(msg_value))"
KEY_TIME = rf"""CASE WHEN regexp_full_match({KEY}, '\d\d-\d\d-\d{{4}} \d\d:\d\d:\d\d')
    AND {KEY} NOT LIKE '%-0000 %' THEN try_strptime({KEY}, {KEY_FORMAT}) END"""
PROBABILITIES = ", ".join(f"p[{k + 1}] AS p{k}" for k in range(6))


def validate_series(source: str, text_expr: str, separator: str = "','") -> str:
    """Build SQL that parses text into ``fields``, ``status``, ``series_text`` and ``series``."""
    trimmed = f"trim({text_expr}, {WHITESPACE_CHARS})"
    trimmed = f"rtrim({trimmed}, ',')" if separator == "','" else trimmed
    return f"""
    SELECT *, array_to_string(fields, ',') AS series_text, try_cast(fields AS DOUBLE[]) AS series,
        CASE WHEN len(fields) = 0 THEN 'empty'
             WHEN NOT list_bool_and(list_transform(fields, lambda f: regexp_full_match(f, {NUMBER_PATTERN})
                 AND isfinite(try_cast(f AS DOUBLE)) IS TRUE)) THEN 'bad_number'
             WHEN len(fields) != 60 THEN 'bad_length' ELSE 'valid' END AS status
    FROM (
        SELECT *, coalesce(list_transform(regexp_split_to_array(nullif({trimmed}, ''), {separator}),
            lambda f: trim(f, {WHITESPACE_CHARS})), []) AS fields
        FROM {source})"""


def unnest_steps(source: str) -> str:
    """Build a subquery that unnests ``series`` into rows with ``step_no`` and ``reading``."""
    return f"""(SELECT *, unnest(range(len(series)))::INT AS step_no, unnest(series) AS reading
    FROM {source})"""


def _parse_file_paths(table: str, kind: str) -> str:
    pattern = rf"'^(train|validate|test)/{kind}/(0|[1-9][0-9]{{0,17}})\.csv$'"
    return f"""(
    SELECT f.*, coalesce(file_no BETWEEN min_index AND max_index, false) AS in_range
    FROM (
        SELECT *, '{kind}' AS kind, nullif(regexp_extract(file_path, {pattern}, 1), '') AS split,
            try_cast(regexp_extract(file_path, {pattern}, 2) AS BIGINT) AS file_no
        FROM {table}) f
    LEFT JOIN split_ranges USING (dataset_id, split))"""


LINES = f"""
blocks AS (
    SELECT l.*, source_url, floor(line_no / if(block_size > 0, block_size, 100)) AS block
    FROM corpus_lines l LEFT JOIN corpus_files USING (corpus_id)),
labelled AS (SELECT *, if(block BETWEEN 0 AND 5, block, NULL)::INT AS label FROM blocks),
lines AS ({validate_series("labelled", "line_text", "' +'")}),
accepted AS (SELECT * FROM lines WHERE status = 'valid' AND label IS NOT NULL)"""

EXAMPLES = f"""
features AS ({validate_series(_parse_file_paths("feature_files", "features"), "file_text", "chr(10)")}),
marks AS (
    SELECT *, list_position(['0', '1', '2', '3', '4', '5'], trim(file_text, {WHITESPACE_CHARS})) - 1 AS label
    FROM {_parse_file_paths("label_files", "labels")}),
examples AS (
    SELECT dataset_id, split, file_no, label, series_text, series,
        greatest(f.modified_at, m.modified_at) AS ready_at
    FROM features f JOIN marks m USING (dataset_id, split, file_no)
    WHERE f.in_range AND status = 'valid' AND label IS NOT NULL)"""

FEED = f"""feed AS ({validate_series("feed_lines", "line_text")})"""

MESSAGES = f"""
messages AS (
    SELECT * REPLACE (if(msg_value IS NOT NULL AND {VALUE} IS NULL, 'bad_bytes', status) AS status)
    FROM ({validate_series("input_messages", VALUE)})),
valid AS (SELECT * FROM messages WHERE status = 'valid')"""

RESULTS = "results AS (SELECT DISTINCT * FROM result_messages)"

DEDUPLICATED_STEPS = """
settled AS (
    SELECT * FROM series_steps WHERE isfinite(reading)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, step_no ORDER BY received_at DESC, reading DESC) = 1),
windows AS (
    SELECT series_id, (step_no - if(step_no < 0, 59, 0)) // 60 AS window_no,
        list(reading ORDER BY step_no) AS series, max(received_at) AS ready_at
    FROM settled GROUP BY ALL HAVING count(*) = 60)"""

MODELS = """
usable AS (
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age
    FROM saved_models
    WHERE isfinite(norm_mean) AND isfinite(norm_std) AND norm_std > 0 AND len(weights) = 546
        AND len(list_filter(weights, lambda w: isfinite(w))) = 546)"""


def build_scoring_ctes(source: str, join_condition: str = "m.age = 1") -> str:
    """Build CTEs that score each source row ``s`` with each usable model ``m`` it joins to.

    The LSTM runs one time step per recursion. Defines ``every_step`` (all steps) and ``scored``
    (final steps only), both with ``p``, ``prediction``, ``confidence`` and ``class_name``.
    """
    return f"""{MODELS},
nets AS MATERIALIZED (
    SELECT model_id,
        list_transform(range(1, 41), lambda j: weights[j:480:40]) AS gates,
        list_transform(range(481, 487), lambda k: weights[k:546:6]) AS readout
    FROM usable),
pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, s.*, m.model_id, m.age,
        list_transform(series, lambda x: (x - m.norm_mean) / m.norm_std) AS inputs
    FROM (SELECT * FROM {source}) s JOIN usable m ON {join_condition}),
states(pair, step_no, h, c) AS (
    SELECT pair, -1, repeat([0::DOUBLE], 10), repeat([0::DOUBLE], 10) FROM pairs
    UNION ALL
    SELECT pair, step_no + 1, list_transform(c, lambda v, u: tanh(v) / (1 + exp(-z[30 + u]))), c
    FROM (
        SELECT pair, step_no, z, list_transform(c, lambda v, u:
            v / (1 + exp(-z[10 + u])) + tanh(z[20 + u]) / (1 + exp(-z[u]))) AS c
        FROM (
            SELECT pair, step_no, c, list_transform(gates, lambda g: list_dot_product(g, x)) AS z
            FROM (
                SELECT pair, step_no, c, gates, [inputs[step_no + 2]] || h || [1] AS x
                FROM states JOIN pairs USING (pair) JOIN nets USING (model_id)
                WHERE step_no + 1 < len(inputs))))),
every_step AS NOT MATERIALIZED (
    SELECT *, list_max(p) AS confidence, list_position(p, confidence) - 1 AS prediction,
        {CLASS_NAMES}[prediction + 1] AS class_name
    FROM (
        SELECT *, list_transform(odds, lambda o: o / list_sum(odds)) AS p
        FROM (
            SELECT pairs.*, step_no,
                list_transform(readout, lambda r: exp(list_dot_product(r, h || [1]))) AS odds
            FROM states JOIN pairs USING (pair) JOIN nets USING (model_id) WHERE step_no >= 0))),
scored AS (SELECT * FROM every_step WHERE step_no = len(series) - 1)"""


LOSS = "-ln(greatest(p[label + 1], 1e-10))"
ACCURACY = "avg((prediction = label)::INT)"
