"""Parse chat templates into an abstract syntax tree (AST).

The language is the subset of Jinja that chat templates need: ``{{ value }}``, ``{# comment #}``, and the statements
``if``, ``elif``, ``else``, ``for``, ``set`` and ``generation``. A ``-`` inside a tag delimiter strips the
whitespace on that side. Expressions support literals, lists, lookups, slices, operators, filters and tests.
Function calls and imports are not supported.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or violates a sandbox restriction."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, lookup, filter (``|name``) or test (``is name``) and its operands."""

    operation: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional. A missing branch evaluates to the test's value, as in ``and`` and ``or``."""

    test: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Body


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class Generation:
    """Text that the model is trained to produce."""

    body: Body


Expression = Constant | Name | Apply | Conditional
Statement = Output | If | For | Assign | Generation
Body = tuple[Statement, ...]

_STRING = r""" "(?:\\.|[^"\\])*" | '(?:\\.|[^'\\])*' """
_TAG = re.compile(
    rf"""\{{\#(?P<comment>.*?)\#\}}
    | \{{\{{(?P<output>(?:{_STRING}|[^"'])*?)\}}\}}
    | \{{%(?P<statement>(?:{_STRING}|[^"'])*?)%\}}""",
    re.DOTALL | re.VERBOSE,
)
_TOKEN = re.compile(rf"{_STRING} | \w+ | [=!<>]= | // | \S", re.DOTALL | re.VERBOSE)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False, "none": None}
# Infix operator precedence; higher binds tighter. The infix "not" is the first token of "not in".
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(("==", "!=", "<", "<=", ">", ">=", "in", "not"), 3),
    "+": 4,
    "-": 4,
    "~": 5,
    **dict.fromkeys(("*", "//", "%"), 6),
}


def parse(source: str) -> Body:
    """Parse template source into a tuple of statements."""
    try:
        return _parse_body(_tokenize_template(source), ends=())[0]
    except RecursionError:
        raise TemplateError("The template is nested too deeply.") from None


class _TagTokenStream:
    """The tokens of one tag, consumed left to right."""

    def __init__(self, code: str, line: int):
        self._tokens = deque(_TOKEN.findall(code))
        self._line = line

    def error(self, expected: str) -> TemplateError:
        found = repr(self._tokens[0]) if self._tokens else "the end of the tag"
        return TemplateError(f"Line {self._line}: expected {expected}, found {found}.")

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def accept(self, *expected: str) -> str | None:
        return self._tokens.popleft() if self.peek() in expected else None

    def expect(self, expected: str) -> None:
        if not self.accept(expected):
            raise self.error(repr(expected))

    def finish(self) -> None:
        if self._tokens:
            raise self.error("the end of the tag")

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise self.error("a name")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.finish()
        return value

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self.accept("if"):
            return value
        test = self._operation(0)
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _operation(self, precedence: int) -> Expression:
        """Parse an expression whose operators all bind more tightly than ``precedence``."""
        if self.accept("not"):
            left = Apply("not", (self._operation(_PRECEDENCE["and"]),))
        elif self.accept("-"):
            left = Apply("-", (Constant(0), self._operation(_PRECEDENCE["*"])))
        else:
            left = self._suffixes(self._atom())
        while _PRECEDENCE.get(self.peek(), 0) > precedence:
            operator = self._tokens.popleft()
            if operator == "not":
                self.expect("in")
            right = self._operation(_PRECEDENCE[operator])
            match operator:
                case "and":
                    left = Conditional(left, right, None)
                case "or":
                    left = Conditional(left, None, right)
                case "not":
                    left = Apply("not", (Apply("in", (left, right)),))
                case _:
                    left = Apply(operator, (left, right))
        return left

    def _atom(self) -> Expression:
        token = self.peek()
        if self.accept("("):
            inner = self._expression()
            self.expect(")")
            return inner
        if self.accept("["):
            return Apply("list", self._items("]"))
        if token.isdecimal():
            return Constant(int(self._tokens.popleft()))
        if len(token) > 1 and token[0] in "'\"":
            literal = self._tokens.popleft()[1:-1]
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda m: _ESCAPES.get(m[1], m[1]),
                    literal,
                    flags=re.DOTALL,
                )
            )
        if not token.isidentifier():
            raise self.error("a value")
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def _suffixes(self, value: Expression) -> Expression:
        while suffix := self.accept(".", "[", "|", "is"):
            if suffix == ".":
                value = Apply("lookup", (value, Constant(self.name())))
            elif suffix == "[":
                value = self._subscript(value)
            elif suffix == "|":
                value = Apply(
                    f"|{self.name()}",
                    (value, *(self._items(")") if self.accept("(") else ())),
                )
            elif self.accept("not"):
                value = Apply("not", (Apply(f"is {self.name()}", (value,)),))
            else:
                value = Apply(f"is {self.name()}", (value,))
        return value

    def _subscript(self, value: Expression) -> Expression:
        bounds = [Constant(None) if self.peek() == ":" else self._expression()]
        if self.accept(":"):
            bounds.append(Constant(None) if self.peek() == "]" else self._expression())
        self.expect("]")
        return Apply("lookup" if len(bounds) == 1 else "slice", (value, *bounds))

    def _items(self, closing_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(closing_token):
            items.append(self._expression())
            if self.peek() != closing_token:
                self.expect(",")
        return tuple(items)


def _tokenize_template(source: str) -> Iterator[Output | _TagTokenStream]:
    """Yield ``Output`` nodes for literal text and ``{{ }}`` tags, and token streams for statement tags."""
    position, strip_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(
                f"Line {_line_number_at(source, position + unclosed.start())}: a tag is never closed."
            )
        code = tag[tag.lastgroup] if tag else ""
        text = text.lstrip() if strip_next else text
        if text := text.rstrip() if code.startswith("-") else text:
            yield Output(Constant(text))
        if tag:
            position = tag.end()
            strip_next = code.endswith("-")
            tokens = _TagTokenStream(
                code.removeprefix("-").removesuffix("-"),
                _line_number_at(source, tag.start()),
            )
            if tag.lastgroup != "comment":
                yield (
                    Output(tokens.last_expression())
                    if tag.lastgroup == "output"
                    else tokens
                )


def _line_number_at(source: str, position: int) -> int:
    return source.count("\n", 0, position) + 1


def _parse_body(
    segments: Iterator[Output | _TagTokenStream], ends: tuple[str, ...]
) -> tuple[Body, _TagTokenStream | None]:
    """Parse statements until a tag starts with one of ``ends``, and return them with that closing tag."""
    body = []
    for segment in segments:
        if isinstance(segment, Output):
            body.append(segment)
        elif segment.peek() in ends:
            return tuple(body), segment
        else:
            body.append(_parse_statement(segment, segments))
    if ends:
        raise TemplateError(f"The template ends without {ends[-1]!r}.")
    return tuple(body), None


def _parse_block(
    segments: Iterator[Output | _TagTokenStream], end_keyword: str
) -> Body:
    body, closing_tag = _parse_body(segments, (end_keyword,))
    closing_tag.expect(end_keyword)
    closing_tag.finish()
    return body


def _parse_statement(
    tag: _TagTokenStream, segments: Iterator[Output | _TagTokenStream]
) -> Statement:
    match tag.accept("if", "for", "set", "generation"):
        case "if":
            return _parse_if(tag, segments)
        case "for":
            name = tag.name()
            tag.expect("in")
            return For(name, tag.last_expression(), _parse_block(segments, "endfor"))
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assign(name, tag.last_expression())
        case "generation":
            tag.finish()
            return Generation(_parse_block(segments, "endgeneration"))
    raise tag.error("a statement")


def _parse_if(tag: _TagTokenStream, segments: Iterator[Output | _TagTokenStream]) -> If:
    test = tag.last_expression()
    then, closing_tag = _parse_body(segments, ("elif", "else", "endif"))
    if closing_tag.accept("elif"):
        return If(test, then, (_parse_if(closing_tag, segments),))
    keyword = closing_tag.accept("else", "endif")
    closing_tag.finish()
    return If(test, then, _parse_block(segments, "endif") if keyword == "else" else ())
