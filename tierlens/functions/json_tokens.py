"""Tokenize valid JSON and track each token's path, for documents of unknown schema or arbitrary depth.

A token is one scalar or bracket, together with the preceding key if it starts an object member. The implementation
uses array functions and is several times slower than ``from_json``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlens.operators.columns import let

ROOT_PATH = "\n1"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = rf"(?s)[\s,]*+(?:({_STRING})\s*+:\s*+)?({_STRING}|[\[\]{{}}]|[^\s,\]}}]++)"


def tokenize_with_paths(text: Column | str) -> Column:
    """Return each token's ``value`` and ``path``. A closing bracket has the same path as its opening bracket.

    A path is ``ROOT_PATH`` followed by one line per component: a key as a JSON string, or a 1-based array index.
    """

    def advance_path(path: Column, token: Column) -> Column:
        """Return the path state after a token. After an opening bracket, it ends in an empty component."""
        last_component = F.substring_index(path, "\n", -1)
        parent_path = F.left(path, F.length(path) - F.length(last_component) - 1)
        key = token["key"]
        component = (
            F.when(
                key == "",
                (F.concat(F.lit("0"), last_component).try_cast("int") + 1).cast(
                    "string"
                ),
            )
            .when(key.contains("\\"), F.to_json(F.try_parse_json(key)))
            .otherwise(key)
        )
        next_path = F.concat_ws(
            "\n", parent_path, component, F.when(_is_opening(token), "")
        )
        return F.when(is_closing(token), parent_path).otherwise(next_path)

    def attach_path(token: Column, path: Column) -> Column:
        return token.withField("path", F.rtrim(path, F.lit("\n")))

    return let(
        _tokenize(text),
        lambda tokens: F.zip_with(
            tokens, _scan(tokens, F.lit("\n"), advance_path), attach_path
        ),
    )


def is_closing(token: Column) -> Column:
    """Check whether a token closes an object or array."""
    return token["value"].isin("}", "]")


def unquote(key: Column) -> Column:
    """Decode a JSON string literal, removing quotes and resolving escapes."""
    return F.when(key.contains("\\"), F.try_parse_json(key).cast("string")).otherwise(
        F.btrim(key, F.lit('"'))
    )


def steps(*keys: str) -> str:
    """Build the relative path for a sequence of nested keys."""
    return "".join(f'\n"{key}"' for key in keys)


def _tokenize(text: Column | str) -> Column:
    groups = enumerate(("key", "value"), start=1)
    return F.arrays_zip(
        *(
            F.regexp_extract_all(text, F.lit(_TOKEN), group).alias(name)
            for group, name in groups
        )
    )


def _is_opening(token: Column) -> Column:
    return token["value"].isin("{", "[")


def _scan(
    items: Column,
    initial_state: Column,
    update_state: Callable[[Column, Column], Column],
) -> Column:
    """Return the state after each item. Works in blocks because every append copies the accumulated array."""
    block_size = F.sqrt(F.size(items)).cast("int") + 1

    def append_state(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(update_state(F.element_at(states, -1), item)))

    def append_block(states: Column, offset: Column) -> Column:
        block_states = F.aggregate(
            F.slice(items, offset + 1, block_size),
            F.array(F.element_at(states, -1)),
            append_state,
        )
        return F.concat(states, F.slice(block_states, 2, block_size))

    return F.slice(
        F.aggregate(
            F.sequence(F.lit(0), F.size(items), block_size),
            F.array(initial_state),
            append_block,
        ),
        2,
        F.size(items),
    )
