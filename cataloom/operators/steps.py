"""Parse the table-valued expressions of queries into rows, at any nesting depth.

Each expression is tokenized once, and a running sum assigns a depth to every bracket and comma. The tokens
are then serialized in a form that simple regular expressions can parse, each followed by a space:

    Nname@place    an identifier and its token position
    Ttext          a string literal
    Ffield         a [field] reference; G if it is accessed on another value
    (2 ,2 )2       brackets and commas at depth 2
    LET IN =       themselves; ? is any other token

Values are URL-encoded, so they contain no spaces or brackets. `f(x, {"a b"})` becomes
`Nf@0 (1 Nx@2 ,1 {2 Ta+b }2 )1 `, and its arguments are delimited by the separators at depth 1.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.query_code import CONNECTORS, token_value, tokenize
from cataloom.functions.sql import let
from cataloom.session import checkpoint

# Functions other than the connectors that build a table from a non-table value.
TABLE_CONSTRUCTORS = (
    "Excel.Workbook",
    "Csv.Document",
    "Json.Document",
    "Table.FromRows",
)

# Node id for any unrecognized expression.
UNKNOWN = "?"

_SOURCE_FUNCTION_PATTERN = "|".join(map(re.escape, CONNECTORS + TABLE_CONSTRUCTORS))
_CONNECTOR_CALL_PATTERN = rf"(?<!\S)N({'|'.join(map(re.escape, CONNECTORS))})@\d+ \(\d+ (?:([TN])([^ @]*)\S* [,)])?"


def node_sql(expr: str) -> str:
    """Return SQL for an expression's node id. Only an identifier, alone or before a bracket, can be a table."""
    position = rf"regexp_extract({expr}, r'\AN[^@]*@(\d+) (?:[({{]|\z)')"
    return f"coalesce(query_id || ':' || nullif({position}, ''), '{UNKNOWN}')"


def string_literal_sql(expr: str) -> str:
    """Return SQL for the value of a single string literal, or null for any other expression."""
    return rf"if({expr} RLIKE r'\AT\S* \z', url_decode(rtrim(substr({expr}, 2))), NULL)"


def list_items_sql(expr: str) -> str:
    """Return SQL for the items of a single list literal, or null for any other expression."""
    return f"if({_collapse_brackets_sql(expr)} = '{{ ', {_split_arguments_sql(expr)}, NULL)"


def string_list_sql(expr: str) -> str:
    """Return SQL for the values of a list of strings or a single string, or null for any other expression."""
    values = f"coalesce(transform({list_items_sql(expr)}, item -> {string_literal_sql('item')}), array({string_literal_sql(expr)}))"
    return let(
        "listed", values, "if(size(array_compact(listed)) = size(listed), listed, NULL)"
    )


def referenced_fields_sql(expr: str) -> str:
    """Return SQL for the fields an expression references at any depth; a field of another value becomes null."""
    field_tokens = rf"regexp_extract_all({expr}, r'(?<!\S)([FG]\S+)')"
    return f"transform({field_tokens}, field -> if(startswith(field, 'F'), url_decode(substr(field, 2)), NULL))"


def parse_queries(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each query with its result `node`, and one row per expression that may yield a table.

    An expression's `form` is name, source, call or null. A name has the `step` it resolves to, if its query
    defines one. A source has the `connector` of its first call and that call's first argument (`given`).
    Names and sources may select an `item`. A call has its function's `name` and its `arguments`.
    """
    let_part_template = r"regexp_extract(code, r'\ALET (.*? )IN (.+)', %d)"
    split_queries = _with_bracket_depths(queries).selectExpr(
        "file_id",
        "query_id",
        "table_name",
        f"if(startswith(code, 'LET '), split({let_part_template % 1}, ',0 '), array()) AS steps",
        f"if(startswith(code, 'LET '), {let_part_template % 2}, code) AS result",
    )
    unexpected_token_pattern = r"r'(?<!\S)(?:LET|IN|,0) '"
    is_valid_step = (
        rf"step RLIKE r'\AN\S+ = .' AND NOT step RLIKE {unexpected_token_pattern}"
    )
    is_well_formed = f"NOT result RLIKE {unexpected_token_pattern} AND forall(steps, step -> {is_valid_step})"
    split_queries = checkpoint(
        split_queries.withColumn(
            "result", F.expr(f"if({is_well_formed}, result, NULL)")
        )
    )

    step_bodies = r"transform(steps, step -> substr(step, instr(step, ' = ') + 3))"
    subexpressions = r"regexp_extract_all(',0 ' || body || ',0 ', r'[({,](\d+) (?=(N\S+ (?:[({].*?)??)[,)}\]]\1 )', 2)"
    expressions = (
        split_queries.filter("result IS NOT NULL")
        .selectExpr(
            "*",
            "transform(steps, step -> substring_index(step, '@', 1)) AS step_names",
            f"transform({step_bodies}, body -> {node_sql('body')}) AS step_nodes",
        )
        .selectExpr(
            "*", f"posexplode(array_append({step_bodies}, result)) AS (earlier, body)"
        )
        .selectExpr("*", f"explode({subexpressions}) AS code")
        .selectExpr("*", f"explode(array({_classify_expression_sql('code')})) AS form")
    )
    latest_step_offset = "array_position(reverse(slice(step_names, 1, earlier)), substring_index(code, '@', 1))"
    call_part_template = f"regexp_extract(if(form = 'source', code, NULL), r'{_CONNECTOR_CALL_PATTERN}', %d)"
    parsed_expressions = expressions.selectExpr(
        *("file_id", "query_id", "table_name", "form"),
        f"{node_sql('code')} AS node",
        "url_decode(substr(substring_index(code, '@', 1), 2)) AS name",
        f"if(form = 'name', step_nodes[earlier - int(nullif({latest_step_offset}, 0))], NULL) AS step",
        f"if(form = 'call', {_split_arguments_sql('code')}, NULL) AS arguments",
        r"url_decode(get(regexp_extract_all(if(form = 'call', NULL, code), r' NItem@\d+ = T(\S*) [,\]]'), 0)) AS item",
        f"nullif({call_part_template % 1}, '') AS connector",
        f"{call_part_template % 2} = 'T' AS is_text",
        f"if({call_part_template % 2} = '', NULL, url_decode({call_part_template % 3})) AS given",
    )
    return split_queries.selectExpr(
        "file_id", "table_name", f"{node_sql('result')} AS node"
    ), checkpoint(parsed_expressions)


def _with_bracket_depths(queries: DataFrame) -> DataFrame:
    """Serialize each query as `code` (see the module docstring); null for unclosed strings or unmatched brackets."""
    query_columns = ["file_id", "query_id", "table_name"]
    token_window = "OVER (PARTITION BY query_id ORDER BY place)"
    tokens = queries.repartition(_partition_count(queries), "query_id").select(
        *query_columns,
        F.posexplode_outer(tokenize("expression")).alias("place", "token"),
    )
    with_depth = tokens.selectExpr(
        "*",
        f"""sum(int(token IN ('(', '[', '{{')) - int(token IN (')', ']', '}}'))) {token_window}
            + int(token IN (')', ']', '}}')) AS depth""",
        f"lag(token) {token_window} AS before",
    )
    # Commas in a `let` nested inside an argument are not argument separators.
    open_let_count = "sum(int(token = 'let') - int(token = 'in')) OVER (PARTITION BY query_id, depth ORDER BY place)"
    with_depth = with_depth.withColumn(
        "in_let", F.expr(f"depth > 0 AND {open_let_count} > 0")
    )
    token = F.col("token")
    is_field = token.startswith("[") & (token != "[")
    value = token_value(
        F.when(is_field, F.btrim(token, F.lit("[] \t\r\n"))).otherwise(token)
    )
    encode_token_sql = r"""CASE
        WHEN token = ',' AND in_let THEN '?'
        WHEN token IN ('(', ')', '[', ']', '{', '}', ',') THEN token || depth
        WHEN left(token, 1) IN (' ', '\t', '\r', '\n') THEN NULL
        WHEN token = '=' OR token IN ('let', 'in') AND depth = 0 THEN upper(token)
        WHEN token = '"' THEN token
        WHEN startswith(token, '"') THEN 'T' || url_encode(value)
        WHEN startswith(token, '[') THEN if(before RLIKE r'\A(?:#"|[\w.)\]}]|\[[^\]])', 'G', 'F') || url_encode(value)
        WHEN token RLIKE r'\A(?:#"|[\w.])' THEN 'N' || url_encode(value) || '@' || place
        ELSE '?' END AS spelled"""
    encoded_tokens = with_depth.withColumn("value", value).selectExpr(
        *query_columns, "place", encode_token_sql
    )
    serialized = encoded_tokens.groupBy(*query_columns).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(place, spelled))).spelled, ' ') || ' ' AS code"
        )
    )
    # Detect an unclosed string, an extra closing bracket, or a missing or mismatched closing bracket.
    unmatched_patterns = (
        rf"\{opening}(\d+) (?!(?>.*?(?=[)\]}}]\{group} ))\{closing})"
        for group, (opening, closing) in enumerate(("()", "[]", "{}"), 1)
    )
    malformed_pattern = "|".join([r'"|[)\]}]0 ', *unmatched_patterns])
    return serialized.select(
        *query_columns,
        F.explode(
            F.array(F.when(~F.col("code").rlike(malformed_pattern), F.col("code")))
        ).alias("code"),
    )


def _partition_count(df: DataFrame) -> int:
    """Return an explicit partition count, which stops AQE from coalescing small but compute-heavy partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _collapse_brackets_sql(expr: str) -> str:
    """Return SQL that replaces each outermost bracket pair and its contents with the opening bracket."""
    return rf"regexp_replace({expr}, r'([(\[{{])(\d+) .*?[)\]}}]\2 ', '$1 ')"


def _split_arguments_sql(expr: str) -> str:
    """Return SQL for the comma-separated items in an expression's single outermost bracket pair."""
    depth, contents = (
        rf"regexp_extract({expr}, r'[({{](\d+) (.*)[)}}]\1 \z', {group})"
        for group in (1, 2)
    )
    return let(
        "held", contents, f"if(held = '', array(), split(held, ',' || {depth} || ' '))"
    )


def _classify_expression_sql(expr: str) -> str:
    form_sql = rf"""CASE WHEN shape RLIKE r'\AN\S+ (?:\{{ [FG]Data )?\z' THEN 'name'
        WHEN shape RLIKE r'\AN(?:{_SOURCE_FUNCTION_PATTERN})@\d+ \( (?:[{{\[] |[FG]\S+ )*+\z' THEN 'source'
        WHEN shape RLIKE r'\AN\S+ \( \z' THEN 'call' END"""
    return let("shape", _collapse_brackets_sql(expr), form_sql)
