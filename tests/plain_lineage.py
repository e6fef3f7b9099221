"""Reference implementation of the column lineage job. Recursively walks a parse tree, one model at a time."""

import re
from typing import NamedTuple

from cataloom.functions.query_code import CONNECTORS
from cataloom.operators.column_moves import PASSTHROUGH_FUNCTIONS
from cataloom.operators.steps import TABLE_CONSTRUCTORS

TOKEN_PATTERN = re.compile(
    r'(?P<gap>[ \t\r\n]+|//[^\n]*|/\*.*?(?:\*/|\Z))|(?P<quoted>#?"(?:[^"]|"")*+")|(?P<plain>[\w.]+)|.',
    re.S | re.A,
)


class UnsupportedExpressionError(Exception):
    pass


class Token(NamedTuple):
    """A string literal, identifier, symbol, or bracketed group whose value is the list of nested tokens."""

    kind: str
    value: object
    written: str
    after_gap: bool


def require(condition):
    if not condition:
        raise UnsupportedExpressionError


def parse(expression):
    require(expression is not None)
    stack = [("", [], 0, False)]
    after_whitespace = False
    source_text = ""
    for match in TOKEN_PATTERN.finditer(expression):
        lexeme = " " if match["gap"] and match[0][0] == "/" else match[0]
        source_text += lexeme
        if lexeme in "([{":
            stack.append((lexeme, [], len(source_text), after_whitespace))
        elif lexeme in ")]}":
            open_bracket, children, start, after_whitespace = stack.pop()
            require(open_bracket + lexeme in ("()", "[]", "{}"))
            stack[-1][1].append(
                Token(open_bracket, children, source_text[start:-1], after_whitespace)
            )
        elif match["quoted"]:
            value = lexeme.lstrip("#")[1:-1].replace('""', '"')
            stack[-1][1].append(
                Token(
                    "name" if lexeme[0] == "#" else "text",
                    value,
                    lexeme,
                    after_whitespace,
                )
            )
        elif not match["gap"]:
            require(lexeme != '"')
            kind = (
                "name"
                if match["plain"] and (len(stack) > 1 or lexeme not in ("let", "in"))
                else lexeme
            )
            stack[-1][1].append(Token(kind, lexeme, lexeme, after_whitespace))
        after_whitespace = bool(match["gap"])
    require(len(stack) == 1)
    return stack[0][1]


def split_tokens(tokens, separator=","):
    """Split tokens on `separator`, ignoring separators that belong to a `let` nested in brackets."""
    parts, let_depth = [[]], 0
    for token in tokens:
        let_depth += {"let": 1, "in": -1}.get(token.written, 0) * (token.kind == "name")
        if token.kind == separator and let_depth <= 0:
            parts.append([])
        else:
            parts[-1].append(token)
    return parts if tokens else []


def token_kinds(tokens):
    return " ".join(token.kind for token in tokens)


def parse_steps(expression):
    """Return (name, tokens) for each query step, with the result expression last."""
    tokens, steps = parse(expression), []
    if tokens and tokens[0].kind == "let":
        require(len(clauses := split_tokens(tokens[1:], "in")) == 2 and clauses[0])
        require(
            all(
                token_kinds(step).startswith("name = ")
                for step in split_tokens(clauses[0])
            )
        )
        steps, tokens = [
            (step[0].value, step[2:]) for step in split_tokens(clauses[0])
        ], clauses[1]
    steps.append((None, tokens))
    require(
        not {"let", "in", ","}
        & {token.kind for _, step_tokens in steps for token in step_tokens}
    )
    return steps


def walk_tokens(tokens):
    """Yield (sibling tokens, index) for every token, depth-first in source order."""
    for index, token in enumerate(tokens):
        yield tokens, index
        if isinstance(token.value, list):
            yield from walk_tokens(token.value)


def text(tokens):
    require(token_kinds(tokens) == "text")
    return tokens[0].value


def parse_list_items(tokens):
    require(token_kinds(tokens) == "{")
    return split_tokens(tokens[0].value)


def names(tokens):
    return [
        text(item)
        for item in (
            parse_list_items(tokens) if token_kinds(tokens) == "{" else [tokens]
        )
    ]


def parse_entries(tokens):
    entries = [parse_list_items(entry) for entry in parse_list_items(tokens)]
    require(all(len(entry) > 1 for entry in entries))
    return [(text(first), *rest) for first, *rest in entries]


def fields(tokens):
    for siblings, index in walk_tokens(tokens):
        token = siblings[index]
        if token.kind == "[" and re.fullmatch(
            r'#"(?:[^"]|"")*"|[^"()\[\]{},=]+',
            field_name := token.written.strip(" \t\r\n"),
        ):
            is_qualified = (
                index
                and not token.after_gap
                and siblings[index - 1].kind in ("name", "(", "[", "{")
            )
            yield (
                None
                if is_qualified
                else token.value[0].value if field_name.startswith('#"') else field_name
            )


def call_effects(function, arguments):
    """Return a call's derived columns as (name, source columns, is_computed) and a predicate for retained columns."""
    _, arg1, arg2, arg3, arg4 = (arguments + [[]] * 5)[:5]
    match function.removeprefix("Table.") if function.startswith("Table.") else None:
        case "SelectColumns":
            return [], names(arg1).__contains__
        case "RemoveColumns":
            derived, dropped = [], names(arg1)
        case "RenameColumns":
            require(all(len(entry) == 2 for entry in parse_entries(arg1)))
            derived, dropped = [
                (text(new), [old], False) for old, new in parse_entries(arg1)
            ], [old for old, _ in parse_entries(arg1)]
        case "DuplicateColumn":
            derived, dropped = [(text(arg2), [text(arg1)], False)], []
        case "AddColumn" if len(arguments) > 2:
            derived, dropped = [(text(arg1), list(fields(arg2)), True)], []
        case "AddIndexColumn":
            derived, dropped = [(text(arg1), [], True)], []
        case "TransformColumns":
            derived, dropped = [
                (source, [source], True) for source, *_ in parse_entries(arg1)
            ], []
        case "ReplaceValue":
            derived, dropped = [
                (source, [source, *fields(arg1), *fields(arg2)], True)
                for source in names(arg4)
            ], []
        case "SplitColumn":
            derived, dropped = [
                (target, [text(arg1)], True) for target in names(arg3)
            ], [text(arg1)]
        case "CombineColumns":
            derived, dropped = [(text(arg3), names(arg1), True)], names(arg1)
        case "Group":
            return [
                (target, list(fields(aggregation)), True)
                for target, aggregation, *_ in parse_entries(arg2)
            ], names(arg1).__contains__
        case "UnpivotOtherColumns":
            return [(text(target), [], True) for target in (arg2, arg3)], names(
                arg1
            ).__contains__
        case "NestedJoin" | "FuzzyNestedJoin":
            derived, dropped = [(text(arg4), [None], True)], []
        case "ExpandRecordColumn" | "ExpandTableColumn":
            require(len(names(arg3 or arg2)) == len(names(arg2)))
            derived, dropped = [
                (target, [text(arg1)], True) for target in names(arg3 or arg2)
            ], [text(arg1)]
        case _:
            require(function in PASSTHROUGH_FUNCTIONS)
            derived, dropped = [], []
    return derived, lambda column: column not in dropped


def find_first_item(tokens):
    for siblings, index in walk_tokens(tokens):
        if siblings[index].value == "Item" and token_kinds(
            siblings[index : index + 4]
        ) in ("name = text", "name = text ,"):
            return siblings[index + 2].value


def connector(tokens):
    calls = (
        siblings[index].value
        for siblings, index in walk_tokens(tokens)
        if token_kinds(siblings[index : index + 2]) == "name ("
    )
    return next((name for name in calls if name in CONNECTORS), None)


def trace_model(queries: list[tuple], columns: list[tuple]) -> set[tuple]:
    """Return lineage rows as (column_id, derivation, source_query, connector, source_item, source_column)."""
    parsed_queries, rows = [], set()
    for name, expression in queries:
        try:
            parsed_queries.append((name, parse_steps(expression)))
        except UnsupportedExpressionError:
            parsed_queries.append((name, [(None, [])]))

    def visit_queries(matches_name, *state):
        matched_queries = [
            (name, steps) for name, steps in parsed_queries if matches_name(name)
        ]
        for name, steps in matched_queries:
            visit(name, steps[:-1], steps[-1][1], *state)
        return matched_queries

    def visit(
        query, prior_steps, tokens, column, is_computed, item, pending_columns=()
    ):
        """Trace `column` to its sources. `pending_columns` is a stack of expanded columns to resolve in a joined table."""
        if (
            state := (
                tokens and id(tokens[0]) or None,
                column,
                is_computed,
                item,
                pending_columns,
            )
        ) in visited:
            return
        visited.add(state)
        try:
            require(tokens and tokens[0].kind == "name")
            head = tokens[0].value
            tail_kinds = token_kinds(tokens[1:])
            source_item = (
                find_first_item(tokens)
                if item is None and not head.startswith("Table.")
                else item
            )
            if not tail_kinds or (
                tail_kinds == "{ [" and tokens[2].written.strip() == "Data"
            ):
                if indices := [
                    index for index, (name, _) in enumerate(prior_steps) if name == head
                ]:
                    return visit(
                        query,
                        prior_steps[: indices[-1]],
                        prior_steps[indices[-1]][1],
                        column,
                        is_computed,
                        source_item,
                        pending_columns,
                    )
                return require(
                    visit_queries(
                        head.__eq__,
                        column,
                        is_computed or bool(pending_columns),
                        source_item,
                    )
                )
            if head in CONNECTORS + TABLE_CONSTRUCTORS and re.fullmatch(
                r"\(( [{\[])*", tail_kinds
            ):
                derivation = (
                    "entered"
                    if not connector(tokens)
                    else "copied" if column == column_name else "renamed"
                )
                return origins.add(
                    (
                        "computed" if is_computed or pending_columns else derivation,
                        query,
                        connector(tokens),
                        source_item,
                        column,
                    )
                )
            require(tail_kinds == "(")
            arguments = split_tokens(tokens[1].value) or [[]]
            if head == "Table.Combine":
                return [
                    visit(
                        query,
                        prior_steps,
                        part,
                        column,
                        is_computed,
                        item,
                        pending_columns,
                    )
                    for part in parse_list_items(arguments[0])
                ]
            derived, is_retained = call_effects(head, arguments)
            mappings = [
                (index, sources, step_computes)
                for index, (target, sources, step_computes) in enumerate(derived)
                if target == column
            ]
            for index, sources, step_computes in mappings or [
                (None, [column], False)
            ] * is_retained(column):
                if step_computes and head.endswith("NestedJoin") and pending_columns:
                    visit(
                        query,
                        prior_steps,
                        arguments[2],
                        pending_columns[-1],
                        is_computed,
                        item,
                        pending_columns[:-1],
                    )
                elif step_computes and head == "Table.ExpandTableColumn":
                    visit(
                        query,
                        prior_steps,
                        arguments[0],
                        sources[0],
                        is_computed,
                        item,
                        (*pending_columns, names(arguments[2])[index]),
                    )
                else:
                    origins.update(
                        [("computed", *[None] * 4)] * (not sources)
                        + [("unknown", *[None] * 4)] * (None in sources)
                    )
                    for source in set(sources) - {None}:
                        visit(
                            query,
                            prior_steps,
                            arguments[0],
                            source,
                            is_computed or step_computes,
                            item,
                            () if step_computes else pending_columns,
                        )
        except UnsupportedExpressionError:
            origins.add(("unknown", *[None] * 4))

    for column_id, table, column_name in columns:
        visited, origins = set(), set()
        table_queries = visit_queries(
            lambda name: name.lower() == table.lower(), column_name, False, None
        )
        rows |= {
            (column_id, *origin)
            for origin in origins
            or [("untraced" if table_queries else "no_query", *[None] * 4)]
        }
    return rows
