"""DuckDB SQL equivalents of the strict parsers, used to define the jobs' expected results."""


def parse_json(text: str, expected_type: str) -> str:
    """Return SQL that parses JSON of `expected_type` (`OBJECT` or `ARRAY`), or yields null."""
    return f"if(json_type(try_cast({text} as json)) = '{expected_type}', try_cast({text} as json), null)"


def json_field(document: str, key: str) -> str:
    """Return SQL that extracts the value for `key`, which is itself a SQL expression.

    For duplicate keys this returns the last value, whereas `->` would return the first.
    """
    reverse_index = f"list_position(list_reverse(json_keys({document})), {key})"
    return f"json_extract({document}, '$.*')[-{reverse_index}]"


def json_string(value: str) -> str:
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', null)"


def json_integer(value: str) -> str:
    return f"if(json_type({value}) in ('BIGINT', 'UBIGINT'), try_cast({value} as bigint), null)"


def json_number(value: str) -> str:
    is_number = f"json_type({value}) in ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({value} as double), null)"


def json_number_or_text(value: str) -> str:
    return f"coalesce({json_number(value)}, {number(json_string(value))})"


def number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} as double), null)"
    )


def utc_time(text: str, zone_pattern: str = r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)") -> str:
    local_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_minutes = f"""if(ends_with({text}, 'Z'), 0, if(({text})[-6] = '-', -1, 1)
        * (60 * try_cast(({text})[-5:-4] as int) + try_cast(({text})[-2:] as int)))"""
    return f"""if(regexp_full_match({text}, '{local_pattern}{zone_pattern}'),
        try_cast(regexp_extract({text}, '{local_pattern}') as timestamp) - to_minutes({offset_minutes}), null)"""
