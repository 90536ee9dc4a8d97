"""The allowlist of operations available to sandboxed templates.

Values are strings, integers, booleans, None, lists and dictionaries. Lookups read only items, never attributes,
so a template cannot access arbitrary Python objects. Missing values evaluate to None. No operation produces a value
larger than ``MAX_SIZE``.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence

from tillwatch.llm.template_syntax import TemplateError

MAX_SIZE = 1 << 28
MAX_ITEMS = 1 << 20


def check_size(size: int, limit: int = MAX_SIZE) -> int:
    if abs(size) > limit:
        raise TemplateError(
            f"The template makes a value of size {size}; the limit is {limit}."
        )
    return size


def as_text(value: object) -> str:
    """Convert a value to output text. None renders as an empty string."""
    if isinstance(value, str | int):
        return str(value)
    if value is not None:
        raise TemplateError(f"A {type(value).__name__} cannot be written out.")
    return ""


def escape(text: str, *controls: str) -> str:
    """Backslash-escape each backslash and the last character of each control string, including overlapping matches."""
    control_patterns = [
        f"{re.escape(control[-1])}(?<={re.escape(control)})"
        for control in map(as_text, controls)
    ]
    text = re.sub("|".join([r"\\", *control_patterns]), r"\\\g<0>", as_text(text))
    check_size(len(text))
    return text


def unescape(text: str) -> str:
    """Reverse ``escape``, regardless of which control strings were used."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _lookup(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    is_valid_index = (
        isinstance(container, str | list)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if is_valid_index else None


def _join(items: Sequence[object], separator: str = "") -> str:
    texts = [as_text(item) for item in items]
    check_size(sum(map(len, texts)) + len(separator) * len(texts))
    return str.join(separator, texts)


def _add(left: object, right: object) -> object:
    if isinstance(left, str | list):
        check_size(
            len(left) + len(right), MAX_SIZE if isinstance(left, str) else MAX_ITEMS
        )
        return left + right
    return _integer_only(operator.add)(left, right)


def _integer_only(function: Callable[[int, int], int]) -> Callable[[int, int], int]:
    """Restrict a binary operator to integers, since on strings ``*`` would repeat and ``%`` would format."""
    return lambda left, right: check_size(
        function(operator.index(left), operator.index(right))
    )


def _replace(text: str, old: str, new: str) -> str:
    check_size(len(text) + str.count(text, old) * len(new))
    return text.replace(old, new)


OPERATIONS: dict[str, Callable] = {
    "lookup": _lookup,
    "slice": lambda items, start, end: items[start:end],
    "list": lambda *items: list(items),
    "not": operator.not_,
    "in": lambda item, items: item in items,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": _add,
    "-": _integer_only(operator.sub),
    "*": _integer_only(operator.mul),
    "//": _integer_only(operator.floordiv),
    "%": _integer_only(operator.mod),
    "~": lambda *parts: _join(parts),
    "|capitalize": str.capitalize,
    "|default": lambda value, fallback="": fallback if value is None else value,
    "|escape": escape,
    "|first": lambda items: _lookup(items, 0),
    "|join": _join,
    "|last": lambda items: _lookup(items, -1),
    "|length": len,
    "|lower": str.lower,
    "|replace": _replace,
    "|trim": str.strip,
    "|upper": str.upper,
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
}
