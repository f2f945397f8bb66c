"""Token-based JSON parsing with no size or depth limits, for the rare inputs that Spark's parser rejects.

Spark's parser fails on numbers over 1,000 digits, nesting over 1,000 levels and keys over 50,000 characters,
although all of these are valid JSON. These expressions are exact but much slower, so they are only a fallback.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
TOKEN_PATTERN = rf"{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,]"

# The JSON grammar as a pushdown automaton. The stack is a string of one-letter states, top first. Each transition maps
# the top state and a token's first character (0 for any number or literal) to the states that replace the top state.
_STATE_AFTER_VALUE = {"V": "E", "a": "b", "c": "b", "m": "p"}
_TRANSITIONS = {
    **{
        "a]": "",
        "b]": "",
        "b,": "c",
    },  # array states: at the start, after a value, after a comma
    **{
        "o}": "",
        'o"': "k",
        "k:": "m",
        "p}": "",
        "p,": "q",
        'q"': "k",
    },  # object states: same, plus before/after a colon
    **{
        state + first_char: nested_state + next_state
        for state, next_state in _STATE_AFTER_VALUE.items()
        for first_char, nested_state in {"0": "", '"': "", "[": "a", "{": "o"}.items()
    },
}

# These are SQL expressions over a variable `json`, because building them with the Column API would take longer than
# most jobs spend evaluating them. Any input after the last valid token becomes a single empty token.
_TOKENS_SQL = (
    rf"regexp_extract_all(json, r'(?s)\G[ \t\n\r]*+(?:({TOKEN_PATTERN})|.++)', 1)"
)
_FINAL_STACK_SQL = f"""
    aggregate({_TOKENS_SQL}, 'V', (stack, token) -> try_element_at(
        map({", ".join(f"'{key}', '{next_states}'" for key, next_states in _TRANSITIONS.items())}),
        left(stack, 1) || translate(left(token, 1), '-123456789tfn', '0000000000000')
    ) || substr(stack, 2))
"""
# Group the tokens by array element or object member, splitting at the outer brackets and the commas at depth 1.
_PARTS_SQL = f"""
    transform(array({_TOKENS_SQL}), tokens -> aggregate(
        tokens,
        named_struct('depth', 0, 'place', 1, 'cuts', array(1)),
        (seen, token) -> named_struct(
            'depth', seen.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')),
            'place', seen.place + 1,
            'cuts', if(seen.depth = 1 AND token IN (',', ']', '}}') AND seen.place > 2,
                seen.cuts || array(seen.place), seen.cuts)
        ),
        seen -> transform(
            slice(seen.cuts, 2, size(seen.cuts)), (cut, n) -> slice(tokens, seen.cuts[n] + 1, cut - seen.cuts[n] - 1)
        )
    ))[0]
"""
_ELEMENTS_SQL = rf"if(json RLIKE r'\A\s*+\[', transform({_PARTS_SQL}, part -> array_join(part, '')), NULL)"
_MEMBERS_SQL = rf"""
    if(json RLIKE r'\A\s*+\{{', aggregate({_PARTS_SQL}, map()::map<string, string>, (found, part) -> map_concat(
        map_filter(found, (name, other) -> name != string(parse_json(part[0]))),
        map(string(parse_json(part[0])), array_join(slice(part, 3, size(part)), ''))
    )), NULL)
"""


def follows_grammar(text: Column) -> Column:
    """Check whether the text is exactly one JSON value; false for null."""
    return _apply_sql_expr(_FINAL_STACK_SQL, text).eqNullSafe("E")


def elements(text: Column) -> Column:
    """Return the elements of a valid JSON array as JSON strings; null for non-arrays."""
    return _apply_sql_expr(_ELEMENTS_SQL, text)


def members(text: Column) -> Column:
    """Parse a valid JSON object into a map of JSON strings (the last duplicate key wins); null for non-objects."""
    return _apply_sql_expr(_MEMBERS_SQL, text)


def _apply_sql_expr(sql_expr: str, text: Column) -> Column:
    return call_function("transform", array(text), expr(f"json -> {sql_expr}"))[0]
