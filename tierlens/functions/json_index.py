"""A structural index for JSON documents that Spark's parser rejects or cannot round-trip exactly.

The parser is limited to 1,000 nesting levels and keys of 50,000 characters, and it rounds numbers. This module splits
the input after every bracket and comma outside a string. The resulting *segments* (``pieces`` in the SQL) concatenate
back to the input, and each has a *depth*, the number of brackets open where it starts. A subtree is therefore a slice
of the segments, and sorting them by depth gives a flat layout in which each object or array is contiguous.

There is no recursion, and no operation costs more than a sort. Every function takes and returns SQL using only built-in
functions, so it runs in the JVM and can be used in a view. It is much slower than the parser, which callers try first.
"""

# No model reads a field below this depth, except through a subtree.
MAX_PARSE_DEPTH = 64
LONG_KEY_THRESHOLD = 10_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SEGMENT = rf'(?s)\G(?:{_STRING}|[^"\[\]{{}},]++)*+([\[\]{{}},])'
_KEY = rf"(?s)\A\s*+({_STRING})\s*+:"
_OPENING, _CLOSING = r"[\[{]", r"[\]}]"

# The RFC 8259 grammar adapted to the flat layout, in which an opening bracket represents its whole subtree.
_SPACE = r"[ \t\r\n]*+"
_STRICT_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
_VALUE = rf"{_SPACE}(?:{_STRICT_STRING}|{_NUMBER}|true|false|null|{_OPENING}){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRICT_STRING}{_SPACE}:{_VALUE}"
_FLAT_LAYOUT = rf"\A{_VALUE},(?:{_MEMBER}(?:,{_MEMBER})*+\}}|{_VALUE}(?:,{_VALUE})*+\]|{_SPACE}{_CLOSING})*+\z"


def is_well_formed(text: str) -> str:
    """Check whether a string is exactly one JSON value, regardless of nesting depth or token length.

    In the flat layout, the n-th opening bracket matches the n-th closing bracket.
    """
    delimiters = "array_join(flat.mark, '')"
    matches_grammar = (
        f"translate({delimiters}, '[{{]}},', ']}}') = translate({delimiters}, '[{{,', '')"
        f" AND array_join(flat.piece, '') RLIKE r'{_FLAT_LAYOUT}'"
    )
    is_single_value = (
        f"octet_length(array_join(pieces, '')) = octet_length({text}) + 1"
        " AND array_min(depths) = 0 AND element_at(depths, -1) = 0"
        " AND size(filter(pieces, (piece, at) -> depths[at] = 0 AND endswith(piece, ','))) = 1"
    )
    return f"{_with_index(text, f'{is_single_value} AND {let(matches_grammar, flat=_flat_layout())}')} <=> true"


def subtrees(text: str, names: tuple[str, ...]) -> str:
    """Extract the raw JSON of each named member of a valid object into an array; null for missing or null members."""
    is_end = "at = 0 OR depths[at] = 1 AND depths[at + 1] <= 1"
    source = "array_join(slice(pieces, ends[number] + 2, last - ends[number]), '')"
    member = f"struct({_key('pieces[ends[number] + 1]')} AS key, {source} AS source)"
    last_match = (
        "try_element_at(filter(members, member -> member.key = wanted), -1).source"
    )
    value = rf"regexp_extract({last_match}, r'{_KEY}\s*+(.*\S)\s*.\z', 2)"
    values = let(
        f"transform(array({', '.join(map(repr, names))}), wanted -> if({value} = 'null', NULL, {value}))",
        ends=f"filter(transform(pieces, (piece, at) -> at), at -> {is_end})",
        members=f"transform(slice(ends, 2, size(ends)), (last, number) -> {member})",
    )
    return _with_index(text, values)


def has_unique_keys(text: str) -> str:
    """Check that no object in valid JSON has duplicate keys, comparing keys after unescaping."""
    keys = f"array_compact(transform(flat, (step, at) -> string(owners[at]) || ':' || {_key('step.piece')}))"
    return _with_index(
        text,
        let(
            "size(array_distinct(keys)) = size(keys)",
            flat=_flat_layout(),
            owners=_container_ids(),
            keys=keys,
        ),
    )


def deduplicate_keys_sql(text: str) -> str:
    """Deduplicate object keys in valid JSON, keeping the last occurrence and preserving all other text verbatim.

    After sorting by object and key, a member is dropped if the next one has the same object and key. Its span ends
    where its next sibling starts. Dropped spans (``losers`` in the SQL) can be nested, so their starts and stops are
    sorted independently and everything from a stop to the next start is retained.
    """
    keyed_member = (
        f"struct(owners[at] AS owner, {_key('step.piece')} AS key, step.at AS start)"
    )
    member_span = "struct(member.owner, member.key, member.start, get(members, at + 1).start AS stop)"
    is_superseded = "member.owner = get(sorted, at + 1).owner AND member.key = get(sorted, at + 1).key"
    extract_span = "(stop, start) -> array_join(slice(pieces, stop + 1, greatest(start - stop, 0)), '')"
    retained_spans = f"zip_with(array(0) || sort_array(losers.stop), sort_array(losers.start) || array(size(pieces)), {extract_span})"
    deduplicated = let(
        _join_segments(retained_spans),
        flat=_flat_layout(),
        owners=_container_ids(),
        members=f"filter(transform(flat, (step, at) -> {keyed_member}), member -> member.key IS NOT NULL)",
        sorted=f"sort_array(transform(members, (member, at) -> {member_span}))",
        losers=f"filter(sorted, (member, at) -> {is_superseded})",
    )
    return _with_index(text, deduplicated)


def truncate_to_parser_limits(text: str) -> str:
    """Make valid JSON parseable: drop content deeper than ``MAX_PARSE_DEPTH`` and use placeholders for long keys."""
    has_long_key = f"length(piece) > {LONG_KEY_THRESHOLD} AND length(regexp_extract(piece, r'{_KEY}')) > {LONG_KEY_THRESHOLD}"
    with_placeholder = rf"""r'"\u0000' || md5(regexp_extract(piece, r'{_KEY}')) || regexp_replace(piece, r'{_KEY}', '":')"""
    truncated = f"""CASE WHEN depths[at] <= {MAX_PARSE_DEPTH} THEN if({has_long_key}, {with_placeholder}, piece)
        WHEN depths[at + 1] = {MAX_PARSE_DEPTH} THEN substring(piece, -1) END"""
    return _with_index(
        text, _join_segments(f"transform(pieces, (piece, at) -> {truncated})")
    )


def restore_long_keys(parsed_map: str, text: str) -> str:
    """Replace placeholders with the original long keys in a map parsed from the truncated form of ``text``."""
    strings = f"regexp_extract_all({text}, r'(?s){_STRING}', 0)"
    raw_key = f"get(filter({strings}, written -> length(written) > {LONG_KEY_THRESHOLD} AND chr(0) || md5(written) = key), 0)"
    restored_key = (
        f"if(startswith(key, chr(0)), coalesce({_unescape(raw_key)}, key), key)"
    )
    return f"transform_keys({parsed_map}, (key, value) -> {restored_key})"


def let(body: str, **bindings: str) -> str:
    """Evaluate each expression once and bind it to its name for use in later bindings and ``body``."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _with_index(text: str, body: str) -> str:
    """Evaluate ``body`` with the input's segments bound to ``pieces`` and their depths to ``depths``.

    A comma is appended to the input before splitting. ``depths`` has one more element than ``pieces``.
    """
    segments, delimiters = (
        f"regexp_extract_all({text} || ',', r'{_SEGMENT}', {group})" for group in (0, 1)
    )
    open_counts, close_counts = (
        _running_count(f"array_join({delimiters}, '')", bracket)
        for bracket in (_OPENING, _CLOSING)
    )
    depths = (
        f"zip_with({open_counts}, {close_counts}, (opened, closed) -> opened - closed)"
    )
    return (
        f"zip_with(array({segments}), array({depths}), (pieces, depths) -> {body})[0]"
    )


def _running_count(delimiters: str, pattern: str) -> str:
    """Compute a running count of ``pattern`` matches in linear time, which ``aggregate`` cannot do.

    After splitting on the pattern, every position in the n-th run has count n.
    """
    return f"flatten(transform(split({delimiters}, r'{pattern}'), (run, number) -> array_repeat(number, length(run) + 1)))"


def _flat_layout() -> str:
    return "sort_array(transform(pieces, (piece, at) -> struct(depths[at], at, piece, substring(piece, -1) AS mark)))"


def _container_ids() -> str:
    """Compute the ID of the enclosing object or array for each segment in the flat layout."""
    return _running_count("array_join(flat.mark, '')", _CLOSING)


def _key(segment: str) -> str:
    """Extract the key at the start of a segment, or null if there is none."""
    raw_key = f"regexp_extract({segment}, r'{_KEY}')"
    unquoted = f"""btrim({raw_key}, '"')"""
    return f"if({segment} RLIKE r'{_KEY}', if(contains({segment}, chr(92)), {_unescape(raw_key)}, {unquoted}), NULL)"


def _unescape(literal: str) -> str:
    return f"coalesce(string(try_parse_json({literal})), {literal})"


def _join_segments(segments: str) -> str:
    return f"trim(TRAILING ',' FROM array_join({segments}, ''))"
