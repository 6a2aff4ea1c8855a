"""Character-level reference implementations of SQL tokenization and validation."""

from __future__ import annotations

import functools
import itertools
from typing import NamedTuple

STATEMENT_KEYWORDS = set(
    "select with insert update delete drop alter create show describe explain".split()
)
MUTATION_KEYWORDS = ("drop", "alter", "delete", "update", "insert")


class Token(NamedTuple):
    kind: str
    text: str
    closed: bool = True


class SqlForm(NamedTuple):
    statements: int
    well_formed: bool
    single_query: bool


OPEN = Token("mark", "(")
CLOSE = Token("mark", ")")


def is_word_char(char: str) -> bool:
    return char.isalnum() or char == "_"


def blank(text: str | None) -> bool:
    return not (text or "").strip()


def tokenize_sql(text: str) -> list[Token]:
    """Split SQL into words, punctuation, literals, quoted identifiers and comments, case-folding words and identifiers."""
    tokens, pos = [], 0
    while pos < len(text):
        char, end = text[pos], pos + 1
        if char in "'\"`":
            while end < len(text) and (
                text[end] != char or text[end : end + 2] == char * 2
            ):
                end += 2 if text[end] == char else 1
            content = text[pos + 1 : end].replace(char * 2, char)
            kind, content = (
                ("literal", content) if char == "'" else ("quoted", content.casefold())
            )
            tokens.append(Token(kind, content, end < len(text)))
            end += 1
        elif text.startswith(("--", "/*"), pos):
            terminator = "\n" if char == "-" else "*/"
            terminator_pos = text.find(terminator, pos + 2)
            tokens.append(Token("comment", "", terminator_pos >= 0 or char == "-"))
            end = len(text) if terminator_pos < 0 else terminator_pos + len(terminator)
        elif is_word_char(char):
            while end < len(text) and is_word_char(text[end]):
                end += 1
            tokens.append(Token("word", text[pos:end].casefold()))
        elif not char.isspace():
            tokens.append(Token("mark", char))
        pos = end
    return tokens


def tokenize_without_comments(text: str | None) -> list[Token]:
    return [token for token in tokenize_sql(text or "") if token.kind != "comment"]


def words(tokens: list[Token]) -> list[str]:
    return [token.text for token in tokens if token.kind == "word"]


def compute_paren_depths(tokens: list[Token]) -> list[int]:
    return list(
        itertools.accumulate((token == OPEN) - (token == CLOSE) for token in tokens)
    )


def nests(tokens: list[Token]) -> bool:
    depths = [0, *compute_paren_depths(tokens)]
    return min(depths) == 0 == depths[-1]


def split_statements(tokens: list[Token]) -> list[list[Token]]:
    groups = itertools.groupby(tokens, lambda token: token == Token("mark", ";"))
    return [list(group) for is_separator, group in groups if not is_separator]


@functools.cache
def form(text: str | None) -> SqlForm:
    statements = split_statements(tokenize_without_comments(text))
    if len(statements) != 1:
        return SqlForm(len(statements), False, False)
    first_token = statements[0][0]
    word_set = set(words(statements[0]))
    well_formed = (
        all(token.closed for token in tokenize_sql(text))
        and nests(statements[0])
        and first_token.kind == "word"
        and first_token.text in STATEMENT_KEYWORDS
        and "form" not in word_set
        and (first_token.text != "with" or "select" in word_set)
    )
    is_read_only = first_token.text in ("select", "with") and not word_set & {
        "insert",
        "update",
        "delete",
    }
    return SqlForm(1, well_formed, well_formed and is_read_only)


def ordered(text: str | None) -> bool | None:
    if not form(text).single_query:
        return None
    tokens = tokenize_without_comments(text)
    pairs_with_depth = zip(tokens, tokens[1:], compute_paren_depths(tokens))
    return (Token("word", "order"), Token("word", "by"), 0) in pairs_with_depth


def extract(output: str | None) -> tuple[str, bool, bool]:
    """Return the candidate SQL and whether the output had a prompt continuation and a code fence."""
    text = output or ""
    heading_positions = (pos for pos in range(len(text)) if text.startswith("###", pos))
    continuation_pos = next(
        (
            pos
            for pos in heading_positions
            if text[pos + 3 :].lstrip()[:12].lower() == "instruction:"
        ),
        None,
    )
    if continuation_pos is not None:
        text = text[:continuation_pos].rstrip()
        text = text[:-6] if text[-6:].lower() == "human:" else text
    parts = text.split("```", 2)
    if len(parts) == 3:
        text = parts[1][3:] if parts[1][:3].lower() == "sql" else parts[1]
    return text.strip(), continuation_pos is not None, len(parts) == 3


@functools.cache
def candidate(output: str | None) -> str:
    return extract(output)[0]


def extract_plain_words(text: str) -> list[str]:
    return [
        "".join(chars).lower()
        for in_word, chars in itertools.groupby(text, is_word_char)
        if in_word
    ]


def keyword_reason(text: str) -> str | None:
    if blank(text):
        return "empty"
    if not set(extract_plain_words(text)) & {
        "select",
        "with",
        "show",
        "describe",
        "explain",
    }:
        return "unsupported"
    space_terminated_chunks = text.strip().lower().split(" ")[:-1]
    return (
        "unsafe"
        if any(chunk.endswith(MUTATION_KEYWORDS) for chunk in space_terminated_chunks)
        else None
    )


def strict_reason(text: str) -> str | None:
    tokens = tokenize_without_comments(text)
    if set(words(tokens)) & set(MUTATION_KEYWORDS):
        return "mutation"
    if not form(text).single_query:
        return "not_query"
    called_functions = {
        token.text
        for token, next_token in zip(tokens, tokens[1:])
        if next_token == OPEN and token.kind != "literal"
    }
    return (
        "reflection"
        if called_functions & {"reflect", "try_reflect", "java_method"}
        else None
    )


def normalised(text: str | None) -> str:
    folded = (text or "").casefold().strip()
    while folded.endswith(";"):
        folded = folded[:-1]
    return " ".join(folded.split())


def is_sql(gold: str | None) -> bool:
    return "".join(
        itertools.takewhile(is_word_char, (gold or "").lstrip())
    ).lower() in ("select", "with")


@functools.cache
def catalog(schema: str | None) -> dict[str, frozenset[str]] | None:
    """Map each table in the schema to its column names, or return None if the schema is invalid or blank."""
    tokens = tokenize_without_comments(schema)
    statements = split_statements(tokens)
    if not all(token.closed for token in tokens) or not all(map(nests, statements)):
        return None
    prefixes = (["create", "table", "if", "not", "exists"], ["create", "table"])
    bodies = [
        statement[len(prefix) :]
        for statement in statements
        for prefix in prefixes
        if words(statement[: len(prefix)]) == prefix
    ]
    tables = [table for table in map(_parse_table_definition, bodies) if table] or [
        _parse_table_definition(statement) for statement in statements
    ]
    return (
        dict(tables) if tables and all(table and table[1] for table in tables) else None
    )


def _parse_table_definition(tokens: list[Token]) -> tuple[str, frozenset[str]] | None:
    depths = compute_paren_depths(tokens)
    if (
        len(tokens) < 3
        or tokens[0].kind not in ("word", "quoted")
        or tokens[1] != OPEN
        or 0 in depths[1:-1]
    ):
        return None
    comma_indices = [
        index
        for index, token in enumerate(tokens)
        if token == Token("mark", ",") and depths[index] == 1
    ]
    leading_tokens = [tokens[index + 1] for index in (1, *comma_indices)]
    constraints = {
        Token("word", word)
        for word in ("primary", "foreign", "unique", "check", "constraint")
    }
    column_names = (
        token.text
        for token in leading_tokens
        if token.kind in ("word", "quoted") and token not in constraints
    )
    return tokens[0].text, frozenset(column_names)
