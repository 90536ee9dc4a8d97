"""Template compiler: applies constant folding, then converts each AST node into a Python closure.

Rendering therefore neither walks the AST nor evaluates generated source code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from tillwatch.llm import template_syntax as syntax
from tillwatch.llm.template_sandbox import OPERATIONS, as_text, check_size
from tillwatch.llm.template_syntax import (
    Body,
    Constant,
    Expression,
    Statement,
    TemplateError,
)

Scope = dict[str, object]

MAX_LOOP_STEPS = 1 << 24
_EVALUATION_ERRORS = (TypeError, ValueError, LookupError, ArithmeticError)


class RenderResult(NamedTuple):
    """Rendered text and the ``(start, end)`` spans, in code points, of the output of ``generation`` blocks."""

    text: str
    generated: list[tuple[int, int]]


def compile_template(
    source: str,
    constants: Mapping[str, object] | None = None,
    max_loop_steps: int = MAX_LOOP_STEPS,
) -> Callable[..., RenderResult]:
    """Return a render function that takes variables as keyword arguments. ``constants`` are bound at compile time."""
    constants = dict(constants or {})
    run_body = _compile_body(fold(syntax.parse(source), dict(constants)))

    def render(**variables: object) -> RenderResult:
        state = _RenderState(max_loop_steps)
        try:
            run_body(variables | constants, state)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(f"The template cannot be rendered: {error}") from error
        return RenderResult("".join(state.parts), state.generated)

    return render


def fold(body: Body, known: Scope) -> Body:
    """Fold constant expressions, eliminate dead branches and merge adjacent text outputs.

    ``known`` holds the variables with compile-time values and is updated in place by the body's assignments.
    """
    folded: list[Statement] = []
    for statement in body:
        for simplified in _fold_statement(statement, known):
            match folded[-1:], simplified:
                case [syntax.Output(Constant(str(before)))], syntax.Output(
                    Constant(str(after))
                ):
                    check_size(len(before) + len(after))
                    folded[-1] = syntax.Output(Constant(before + after))
                case _:
                    folded.append(simplified)
    return tuple(folded)


def _fold_statement(statement: Statement, known: Scope) -> Iterator[Statement]:
    match statement:
        case syntax.Output(value):
            match value := _fold_expression(value, known):
                case Constant(str() | int() | None as constant):
                    value = Constant(as_text(constant))
            yield syntax.Output(value)
        case syntax.Assign(name, value):
            value = _fold_expression(value, known)
            known.pop(name, None)
            if isinstance(value, Constant):
                known[name] = value.value
            yield syntax.Assign(name, value)
        case syntax.Generation(body):
            yield syntax.Generation(fold(body, known))
        case syntax.For(name, items, body):
            loop_scope = {
                key: value for key, value in known.items() if key not in (name, "loop")
            }
            yield syntax.For(
                name, _fold_expression(items, known), fold(body, loop_scope)
            )
        case syntax.If(test, then, otherwise):
            test = _fold_expression(test, known)
            if isinstance(test, Constant):
                yield from fold(then if test.value else otherwise, known)
                return
            branch_scopes = dict(known), dict(known)
            yield syntax.If(test, *map(fold, (then, otherwise), branch_scopes))
            for name, value in list(known.items()):
                if any(
                    name not in branch_scope or branch_scope[name] is not value
                    for branch_scope in branch_scopes
                ):
                    del known[name]


def _fold_expression(expression: Expression | None, known: Scope) -> Expression | None:
    match expression:
        case syntax.Name(name) if name in known:
            return Constant(known[name])
        case syntax.Conditional(test, then, otherwise):
            test, then, otherwise = (
                _fold_expression(part, known) for part in (test, then, otherwise)
            )
            if isinstance(test, Constant):
                return (then if test.value else otherwise) or test
            return syntax.Conditional(test, then, otherwise)
        case syntax.Apply(operation, operands):
            if operation not in OPERATIONS:
                raise TemplateError(f"Templates cannot use {operation!r}.")
            operands = tuple(_fold_expression(operand, known) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                try:
                    return Constant(
                        OPERATIONS[operation](*(operand.value for operand in operands))
                    )
                except _EVALUATION_ERRORS:
                    # Defer the error to render time, since this expression may never be evaluated.
                    pass
            return syntax.Apply(operation, operands)
    return expression


class _RenderState:
    """Output buffer and remaining loop iteration budget for one render call."""

    def __init__(self, steps: int):
        self.parts: list[str] = []
        self.generated: list[tuple[int, int]] = []
        self.length = 0
        self.steps = steps

    def write(self, text: str) -> None:
        self.length = check_size(self.length + len(text))
        self.parts.append(text)


def _compile_body(body: Body) -> Callable[[Scope, _RenderState], None]:
    steps = [_compile_statement(statement) for statement in body]

    def run_body(scope: Scope, state: _RenderState) -> None:
        for step in steps:
            step(scope, state)

    return steps[0] if len(steps) == 1 else run_body


def _compile_statement(statement: Statement) -> Callable[[Scope, _RenderState], None]:
    match statement:
        case syntax.Output(value):
            evaluate = _compile_expression(value)
            return lambda scope, state: state.write(as_text(evaluate(scope)))
        case syntax.Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, state: scope.update({name: evaluate(scope)})
        case syntax.If(test, then, otherwise):
            evaluate_test = _compile_expression(test)
            run_then = _compile_body(then)
            run_otherwise = _compile_body(otherwise)
            return lambda scope, state: (
                run_then if evaluate_test(scope) else run_otherwise
            )(scope, state)
        case syntax.For(name, items, body):
            return _compile_loop(name, _compile_expression(items), _compile_body(body))
        case syntax.Generation(body):
            return _compile_generation_block(_compile_body(body))


def _compile_loop(
    name: str, evaluate_items: Callable[[Scope], object], run_body: Callable
) -> Callable[[Scope, _RenderState], None]:
    def run_loop(scope: Scope, state: _RenderState) -> None:
        items = evaluate_items(scope) or []
        state.steps -= (count := len(items))
        if state.steps < 0:
            raise TemplateError("It takes too many loop steps.")
        for index, item in enumerate(items):
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == count - 1,
                "length": count,
            }
            run_body(scope | {name: item, "loop": loop}, state)

    return run_loop


def _compile_generation_block(
    run_body: Callable,
) -> Callable[[Scope, _RenderState], None]:
    def run_and_record_span(scope: Scope, state: _RenderState) -> None:
        start = state.length
        num_prior_spans = len(state.generated)
        run_body(scope, state)
        state.generated[num_prior_spans:] = (
            [(start, state.length)] if state.length > start else []
        )

    return run_and_record_span


def _compile_expression(expression: Expression) -> Callable[[Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case syntax.Name(name):
            return lambda scope: scope.get(name)
        case syntax.Apply(operation, operands):
            function = OPERATIONS[operation]
            arguments = [_compile_expression(operand) for operand in operands]
            return lambda scope: function(*[argument(scope) for argument in arguments])
        case syntax.Conditional(test, then, otherwise):
            evaluate_test, if_true, if_false = (
                part and _compile_expression(part) for part in (test, then, otherwise)
            )

            def evaluate_conditional(scope: Scope) -> object:
                test_value = evaluate_test(scope)
                branch = if_true if test_value else if_false
                return branch(scope) if branch else test_value

            return evaluate_conditional
