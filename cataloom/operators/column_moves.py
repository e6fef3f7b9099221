"""Column lineage for Power Query table functions, as moves: edges from a call's result back to its arguments.

A move applies to the column named in `label`. An unlabeled move is the default for columns without their own.
It points to column `next_label` of table `next_node`, and its `kind` is one of:

    copy       values are unchanged                computed   values are derived from that column
    constant   values have no source column        drop       the column is absent from the result
    join       nested rows of a joined table       expand     column `wanted` of those nested rows
    unknown    lineage cannot be determined
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cataloom.functions.sql import let
from cataloom.operators.steps import (
    referenced_fields_sql,
    list_items_sql,
    string_list_sql,
    node_sql,
    string_literal_sql,
)

# The only functions assumed to pass every column through unchanged.
PASSTHROUGH_FUNCTIONS = (
    "Table.SelectRows",
    "Table.Sort",
    "Table.Distinct",
    "Table.FirstN",
    "Table.Skip",
    "Table.Buffer",
    "Table.ReorderColumns",
    "Table.TransformColumnTypes",
    "Table.PromoteHeaders",
)


def _move_sql(
    kind: str,
    label: str = "NULL",
    next_label: str = "NULL",
    table: str = "NULL",
    wanted: str = "NULL",
) -> str:
    """Build SQL for one move. If `table` is omitted, the move points to the call's first argument."""
    fields = {
        "label": label,
        "next_label": next_label,
        "other_table": table,
        "wanted": wanted,
    }
    return f"struct({kind} AS kind, {', '.join(f'string({value}) AS {name}' for name, value in fields.items())})"


def _argument_sql(index: int) -> str:
    return f"get(arguments, {index})"


def _name_list_argument(index: int) -> str:
    return string_list_sql(_argument_sql(index))


def _single_name_list(code: str) -> str:
    """Build SQL wrapping a string literal in an array. A malformed argument yields null for all the call's moves."""
    return let("one", string_literal_sql(code), "if(one IS NULL, NULL, array(one))")


def _single_name_argument(index: int) -> str:
    return _single_name_list(_argument_sql(index))


def _copy_moves(column_names: str) -> str:
    return f"transform({column_names}, stays -> {_move_sql("'copy'", 'stays')})"


def _drop_moves(column_names: str) -> str:
    return f"transform({column_names}, gone -> {_move_sql("'drop'", 'gone')})"


def _derive_moves(
    output_columns: str, source_columns: str, kind: str = "computed"
) -> str:
    """Build SQL linking each output column to every source column. A null source yields an `unknown` move."""
    moves_per_source = f"transform(olds, old -> {_move_sql(f"if(old IS NULL, 'unknown', '{kind}')", 'new', 'old')})"
    moves_per_output = f"transform({output_columns}, new -> if(size(olds) = 0, array({_move_sql("'constant'", 'new')}), {moves_per_source}))"
    return let(
        "olds", source_columns, f"if(olds IS NULL, NULL, flatten({moves_per_output}))"
    )


def _flat_map_entries(index: int, body: str) -> str:
    """Build SQL that flat-maps `body` over each `entry` of an argument such as `{{"a", ...}, {"b", ...}}`."""
    entry_sql = let(
        "entry", list_items_sql("written"), f"if(size(entry) >= 2, {body}, NULL)"
    )
    return f"flatten(transform({list_items_sql(_argument_sql(index))}, written -> {entry_sql}))"


_COPY_OTHER_COLUMNS = f"array({_move_sql("'copy'")})"
_EMPTY_ARRAY = "array()::array<string>"
_FIRST = _single_name_list("entry[0]")
_SECOND = _single_name_list("if(size(entry) = 2, entry[1], NULL)")
_GROUPED = _flat_map_entries(2, _FIRST)
_UNPIVOTED = f"concat({_single_name_argument(2)}, {_single_name_argument(3)})"
_EXPANDED = let(
    "news",
    f"if(size(arguments) > 3, {_name_list_argument(3)}, {_name_list_argument(2)})",
    f"if(size(news) = size({_name_list_argument(2)}), news, NULL)",
)
_EXPAND_MOVE = _move_sql(
    "'expand'", "new", string_literal_sql(_argument_sql(1)), wanted="inside"
)
_JOINED = [
    f"transform({_single_name_argument(4)}, new -> {_move_sql("'join'", 'new', table=_argument_sql(2))})",
    _COPY_OTHER_COLUMNS,
]

_MOVES_BY_FUNCTION = dict.fromkeys(PASSTHROUGH_FUNCTIONS, [_COPY_OTHER_COLUMNS]) | {
    "Table.SelectColumns": [_copy_moves(_name_list_argument(1))],
    "Table.RemoveColumns": [_drop_moves(_name_list_argument(1)), _COPY_OTHER_COLUMNS],
    "Table.RenameColumns": [
        _flat_map_entries(
            1,
            f"concat({_derive_moves(_SECOND, _FIRST, 'copy')}, {_drop_moves(_FIRST)})",
        ),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.DuplicateColumn": [
        _derive_moves(_single_name_argument(2), _single_name_argument(1), "copy"),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.AddColumn": [
        _derive_moves(
            _single_name_argument(1), referenced_fields_sql(_argument_sql(2))
        ),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.AddIndexColumn": [
        _derive_moves(_single_name_argument(1), _EMPTY_ARRAY),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.TransformColumns": [
        _flat_map_entries(1, _derive_moves(_FIRST, _FIRST)),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.ReplaceValue": [
        let(
            "used",
            referenced_fields_sql(f"{_argument_sql(1)} || {_argument_sql(2)}"),
            f"flatten(transform({_name_list_argument(4)}, own -> {_derive_moves('array(own)', 'array_append(used, own)')}))",
        ),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.SplitColumn": [
        _derive_moves(_name_list_argument(3), _single_name_argument(1)),
        _drop_moves(_single_name_argument(1)),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.CombineColumns": [
        _derive_moves(_single_name_argument(3), _name_list_argument(1)),
        _drop_moves(_name_list_argument(1)),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.Group": [
        _flat_map_entries(2, _derive_moves(_FIRST, referenced_fields_sql("entry[1]"))),
        _copy_moves(f"array_except({_name_list_argument(1)}, {_GROUPED})"),
    ],
    "Table.UnpivotOtherColumns": [
        _derive_moves(_UNPIVOTED, _EMPTY_ARRAY),
        _copy_moves(f"array_except({_name_list_argument(1)}, {_UNPIVOTED})"),
    ],
    "Table.Combine": [
        f"transform({list_items_sql(_argument_sql(0))}, part -> {_move_sql("'copy'", table='part')})"
    ],
    "Table.NestedJoin": _JOINED,
    "Table.FuzzyNestedJoin": _JOINED,
    "Table.ExpandRecordColumn": [
        _derive_moves(_EXPANDED, _single_name_argument(1)),
        _drop_moves(_single_name_argument(1)),
        _COPY_OTHER_COLUMNS,
    ],
    "Table.ExpandTableColumn": [
        f"zip_with({_EXPANDED}, {_name_list_argument(2)}, (new, inside) -> {_EXPAND_MOVE})",
        _drop_moves(_single_name_argument(1)),
        _COPY_OTHER_COLUMNS,
    ],
}


def call_moves(calls: DataFrame) -> DataFrame:
    """Return the moves from each call's `node`. Unsupported functions and malformed arguments yield `unknown`."""
    when_clauses = " ".join(
        f"WHEN '{function}' THEN concat({', '.join(moves)})"
        for function, moves in _MOVES_BY_FUNCTION.items()
    )
    moves_sql = f"inline(coalesce(CASE name {when_clauses} END, array({_move_sql("'unknown'")})))"
    return calls.selectExpr(
        "file_id",
        "query_id",
        "node",
        f"{node_sql(_argument_sql(0))} AS first_table",
        moves_sql,
    ).selectExpr(
        *("file_id", "query_id", "node", "kind", "label", "next_label", "wanted"),
        f"if(other_table IS NULL, first_table, {node_sql('other_table')}) AS next_node",
    )
