"""A small sandboxed language for chat templates, compiled to Python closures.

::

    {{ expression }}                                renders the value as text
    {% for message in messages %} {% endfor %}      exactly once, at the top level
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% set name = expression %}                     scoped to the rest of the enclosing block
    {% generation %} {% endgeneration %}            marks text to include in the training loss
    {# comment #}

A ``-`` just inside a tag's delimiter strips the whitespace on that side. Expressions use Python
syntax and may contain literals, the template's constants, ``+``, ``-``, ``%``, comparisons,
``in``, ``and``, ``or``, ``not``, ``a if b else c`` and the `FUNCTIONS`. The `TURN_VARIABLES` are also
available inside the loop. No other names or attributes are accessible, and source code is never
evaluated. Turns are rendered independently, so a long conversation can be rendered in chunks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

TURN_VARIABLES = (
    "message.role",
    "message.content",
    "loop.index",
    "loop.first",
    "loop.last",
    "loop.length",
)
FUNCTIONS = {
    "length": len,
    "lower": str.lower,
    "title": str.title,
    "trim": str.strip,
    "upper": str.upper,
}

_TAG_PATTERN = re.compile(
    r"""(?:\s*\{\{-|\{\{)(?P<output>(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?)(?:-\}\}\s*|\}\})"""
    r"|(?:\s*\{%-|\{%)\s*(?P<keyword>\w+)(?P<rest>.*?)(?:-%\}\s*|%\})"
    r"|(?:\s*\{#-|\{#).*?(?:-#\}\s*|#\})",
    re.DOTALL,
)
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
    ast.Not: operator.not_,
}
# Variables are inlined, so each `set` tag in a chain could double the size of the tree.
_MAX_OPERATIONS = 10_000


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox."""


class Constant(NamedTuple):
    """A compile-time constant, including literal text."""

    value: Any


class Variable(NamedTuple):
    """A reference to one of the `TURN_VARIABLES`."""

    name: str


class Operation(NamedTuple):
    """A permitted operator or function with its arguments."""

    function: Callable
    arguments: tuple


class Conditional(NamedTuple):
    """A branch between two expressions or two blocks."""

    test: Any
    then: Any
    otherwise: Any


class Block(NamedTuple):
    """A sequence of nodes rendered in order."""

    nodes: tuple


class GenerationBlock(NamedTuple):
    """A block whose output is included in the loss mask."""

    body: Block


class TemplateTree(NamedTuple):
    """The blocks rendered before the message loop, for each turn, and after the loop."""

    opening: Block
    turn: Block
    closing: Block


class RenderBuffer:
    """Accumulates rendered text and its generation spans, measured in code points."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[
    [Sequence[tuple[str, str]], int, int | None], tuple[str, list[tuple[int, int]]]
]


def compile_template(
    source: str, constants: Mapping[str, str | int | bool] | None = None
) -> Renderer:
    """Compile a template into a function that renders (role, content) pairs to text and generation spans.

    To render a chunk of a conversation, also pass that function the number of preceding turns and the total turn count.
    """
    try:
        write_opening, write_turn, write_closing = map(
            _compile_writer, parse(source, constants)
        )
    except RecursionError as error:
        raise TemplateError("the template is nested too deeply") from error

    def render(
        turns: Sequence[tuple[str, str]], offset: int = 0, total: int | None = None
    ):
        total = len(turns) if total is None else total
        buffer = RenderBuffer()
        if offset == 0:
            write_opening((), buffer)
        for index, (role, content) in enumerate(turns, offset + 1):
            write_turn(
                (role, content, index, index == 1, index == total, total), buffer
            )
        if offset + len(turns) == total:
            write_closing((), buffer)
        return "".join(buffer.parts), buffer.spans

    return render


def parse(
    source: str, constants: Mapping[str, str | int | bool] | None = None
) -> TemplateTree:
    """Parse a template into a syntax tree and apply constant folding."""
    if not all(isinstance(value, (str, int)) for value in (constants or {}).values()):
        raise TemplateError("constants must be strings, integers or booleans")
    parser = _Parser(source)
    scope = {name: Constant(value) for name, value in (constants or {}).items()}
    opening, _, loop_header = parser.block(scope, "for")
    if loop_header.split() != ["message", "in", "messages"]:
        raise TemplateError("the loop must read: for message in messages")
    turn, *_ = parser.block(
        scope | {name: Variable(name) for name in TURN_VARIABLES}, "endfor"
    )
    closing, *_ = parser.block(scope, "end of template")
    return TemplateTree(*map(_fold_constants, (opening, turn, closing)))


class _Parser:
    def __init__(self, source: str):
        self._tags = self._scan(source)
        self._generating = False

    @staticmethod
    def _scan(source: str) -> Iterator[tuple[str, str]]:
        position = 0
        for tag in _TAG_PATTERN.finditer(source):
            yield "plain text", source[position : tag.start()]
            if tag["keyword"]:
                yield tag["keyword"], tag["rest"]
            elif tag["output"] is not None:
                yield "an output", tag["output"]
            position = tag.end()
        yield "plain text", source[position:]
        yield "end of template", ""

    def block(self, scope: dict, *end_tags: str) -> tuple[Block, str, str]:
        """Parse up to one of ``end_tags``; return the block, that tag and its argument. ``set`` mutates ``scope``."""
        nodes = []
        while True:
            match next(self._tags):
                case kind, text if kind in end_tags:
                    return Block(tuple(nodes)), kind, text
                case "plain text", text if re.search(r"\{[{%#]", text):
                    raise TemplateError(f"a tag is not closed in {text!r}")
                case "plain text", text:
                    nodes.append(Constant(text))
                case "an output", text:
                    nodes.append(_parse_expression(text, scope))
                case "set", text if assignment := re.fullmatch(
                    r"\s*(\w+)\s*=(.*)", text, re.DOTALL
                ):
                    scope[assignment[1]] = _parse_expression(assignment[2], scope)
                case "if", text:
                    nodes.append(self._choice(text, scope))
                case "generation", _ if not self._generating:
                    self._generating = True
                    nodes.append(
                        GenerationBlock(self.block(dict(scope), "endgeneration")[0])
                    )
                    self._generating = False
                case kind, _:
                    raise TemplateError(
                        f"found {kind} while looking for {' or '.join(end_tags)}"
                    )

    def _choice(self, test: str, scope: dict) -> Conditional:
        then, end_tag, text = self.block(dict(scope), "elif", "else", "endif")
        if end_tag == "elif":
            otherwise = Block((self._choice(text, scope),))
        else:
            otherwise = (
                self.block(dict(scope), "endif")[0] if end_tag == "else" else Block(())
            )
        return Conditional(_parse_expression(test, scope), then, otherwise)


def _parse_expression(source: str, scope: Mapping[str, Any]):
    def convert(node: ast.expr):
        match node:
            case ast.Constant(value=str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(node) in scope:
                return scope[ast.unparse(node)]
            case ast.List(elts=values) | ast.Tuple(elts=values):
                return Operation(lambda *items: items, tuple(map(convert, values)))
            case ast.Call(func=ast.Name(id=name), args=[argument], keywords=[]) if (
                name in FUNCTIONS
            ):
                return Operation(FUNCTIONS[name], (convert(argument),))
            case ast.UnaryOp(op=op, operand=value) if type(op) in _OPERATORS:
                return Operation(_OPERATORS[type(op)], (convert(value),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Operation(_OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.IfExp(test=test, body=then, orelse=otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
            case ast.BoolOp(op=op, values=[head, *tail]):
                first = convert(head)
                rest = convert(ast.BoolOp(op, tail) if tail[1:] else tail[0])
                return (
                    Conditional(first, rest, first)
                    if isinstance(op, ast.And)
                    else Conditional(first, first, rest)
                )
        raise TemplateError(f"{ast.unparse(node)} is not allowed here")

    try:
        tree = convert(ast.parse(f"({source.strip()})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source.strip()!r} is no expression") from error
    if _is_too_large(tree):
        raise TemplateError(f"an expression has more than {_MAX_OPERATIONS} operations")
    return tree


def _is_too_large(tree) -> bool:
    """Check the node limit, stopping early as shared subtrees can make a tree exponentially larger than its source."""
    stack = [tree]
    for _ in range(_MAX_OPERATIONS):
        node = stack.pop()
        stack += (
            node.arguments
            if isinstance(node, Operation)
            else node if isinstance(node, Conditional) else ()
        )
        if not stack:
            return False
    return True


def _fold_constants(node):
    match node:
        case Operation(function, arguments):
            arguments = tuple(map(_fold_constants, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Operation(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            test = _fold_constants(test)
            if isinstance(test, Constant):
                return _fold_constants(then if test.value else otherwise)
            return Conditional(test, _fold_constants(then), _fold_constants(otherwise))
        case GenerationBlock(body):
            return GenerationBlock(_fold_constants(body))
        case Block(nodes):
            merged = []
            for folded in map(_fold_constants, nodes):
                for child in folded.nodes if isinstance(folded, Block) else [folded]:
                    if (
                        isinstance(child, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        merged[-1] = Constant(f"{merged[-1].value}{child.value}")
                    elif child != Constant(""):
                        merged.append(child)
            return Block(tuple(merged))
    return node


def _compile_evaluator(node) -> Callable[[tuple], Any]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Variable(name):
            return operator.itemgetter(TURN_VARIABLES.index(name))
        case Operation(function, arguments):
            evaluators = list(map(_compile_evaluator, arguments))
            return lambda turn: function(*[evaluate(turn) for evaluate in evaluators])
    test, then, otherwise = map(_compile_evaluator, node)
    return lambda turn: then(turn) if test(turn) else otherwise(turn)


def _compile_writer(node) -> Callable[[tuple, RenderBuffer], None]:
    match node:
        case Block(nodes):
            writers = list(map(_compile_writer, nodes))

            def write_block(turn: tuple, buffer: RenderBuffer) -> None:
                for write in writers:
                    write(turn, buffer)

            return write_block
        case GenerationBlock(body):
            write_body = _compile_writer(body)

            def write_generation_block(turn: tuple, buffer: RenderBuffer) -> None:
                start = buffer.length
                write_body(turn, buffer)
                buffer.spans.append((start, buffer.length))

            return write_generation_block
        case Conditional():
            test = _compile_evaluator(node.test)
            then = _compile_writer(node.then)
            otherwise = _compile_writer(node.otherwise)
            return lambda turn, buffer: (then if test(turn) else otherwise)(
                turn, buffer
            )
    evaluate = _compile_evaluator(node)
    return lambda turn, buffer: buffer.write(str(evaluate(turn)))
