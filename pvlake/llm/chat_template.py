"""Formatting conversations by a template: a small sandboxed language compiled into Python closures.

A template is text with ``{{ value }}``, ``{% for m in messages %} ... {% endfor %}``,
``{% if %} ... {% elif %} ... {% else %} ... {% endif %}`` and
``{% generation %} ... {% endgeneration %}`` around what a model learns to write.  A
dash inside a tag (``{%-``, ``-%}``) strips the white space beside it.  Values are
quoted strings, ``true``, ``false``, ``none``, names of loops, and fields of them
(``m.role`` or ``m['role']``), joined by ``+``, ``==``, ``!=``, ``not``, ``and`` and
``or``, and passed through filters (``m.text | trim | escape``).  There are no calls,
no assignments, and no way to reach anything but the fields of a message and of ``loop``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

Names = dict[str, Any]
Value = Callable[[Names], Any]
#: What a rendered template consists of: a text and whether the model learns it; None after each message.
Piece = tuple[str, bool] | None


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    """A name followed by the fields to look up in it."""
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or filter and what it applies to."""
    name: str
    args: tuple[Any, ...]


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Choose:
    """Branches ``(condition, body)``, the first true one taken."""
    branches: tuple[tuple[Any, tuple], ...]


@dataclass(frozen=True)
class Loop:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _text(value: Any) -> str:
    return "" if value is None else str(value)


OPERATORS: dict[str, Callable[..., Any]] = {
    "+": lambda a, b: _text(a) + _text(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}
FILTERS: dict[str, Callable[[Any], Any]] = {
    "trim": lambda a: _text(a).strip(),
    "lower": lambda a: _text(a).lower(),
    "upper": lambda a: _text(a).upper(),
}

_TAG = re.compile(r"\s*\{([{%])-(.*?)(-?)[}%]\}|\{([{%])(.*?)(-?)[}%]\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<string>"[^"]*"|'[^']*')|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|.()\[\]]))""")
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))  # from the loosest to the tightest
_LITERALS = {"true": True, "false": False, "none": None}


class _Expression:
    """A parser of one expression, one method per level of precedence."""

    def __init__(self, source: str, filters: Iterable[str]):
        self.filters, self.tokens, at = set(filters), [], 0
        while source[at:].strip():
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"unexpected {source[at:].strip()!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        """The next token's text if it is one of ``wanted`` (words or signs, not strings)."""
        kind, text = self.tokens[0]
        return self.tokens.pop(0)[1] if kind in ("name", "sign") and text in wanted else None

    def need(self, kind: str) -> str:
        if self.tokens[0][0] != kind:
            raise TemplateError(f"expected a {kind}, found {self.tokens[0][1]!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> Any:
        value = self.joined(*_LEVELS)
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def joined(self, signs: tuple[str, ...], *tighter: tuple[str, ...]) -> Any:
        def operand() -> Any:
            if signs == ("and",) and self.take("not"):
                return Apply("not", (operand(),))
            return self.joined(*tighter) if tighter else self.filtered()
        left = operand()
        while sign := self.take(*signs):
            left = Apply(sign, (left, operand()))
        return left

    def filtered(self) -> Any:
        value = self.single()
        while self.take("|"):
            name = self.need("name")
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(f"|{name}", (value,))
        return value

    def single(self) -> Any:
        if self.take("("):
            value = self.joined(*_LEVELS)
            if not self.take(")"):
                raise TemplateError("missing )")
            return value
        if self.tokens[0][0] == "string":
            return Constant(self.need("string")[1:-1])
        name = self.need("name")
        if name in _LITERALS:
            return Constant(_LITERALS[name])
        path = [name]
        while sign := self.take(".", "["):
            path.append(self.need("name") if sign == "." else self.need("string")[1:-1])
            if sign == "[" and not self.take("]"):
                raise TemplateError("missing ]")
        return Field(tuple(path))


def parse(source: str, filters: Iterable[str] = FILTERS) -> tuple:
    """The syntax tree of a template."""
    tokens: list[tuple[str, str]] = []
    at, strip = 0, False
    for m in _TAG.finditer(source):
        text = source[at:m.start()]
        tokens.append(("text", text.lstrip() if strip else text))
        tokens.append((m[1] or m[4], (m[2] if m[1] else m[5]).strip()))
        at, strip = m.end(), bool(m[3] or m[6])
    tokens.append(("text", source[at:].lstrip() if strip else source[at:]))
    tokens.reverse()
    loops = 0

    def body(*ends: str) -> tuple[tuple, str]:
        """The nodes up to one of the tags ``ends``, and that tag."""
        nonlocal loops
        nodes: list[Any] = []
        while tokens:
            kind, content = tokens.pop()
            word, _, rest = content.partition(" ")
            if kind == "text":
                nodes.append(Show(Constant(content)))
            elif kind == "{":
                nodes.append(Show(_Expression(content, filters).whole()))
            elif word in ends:
                return tuple(nodes), content
            elif word == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            elif word == "for":
                if not (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+messages", rest.strip())):
                    raise TemplateError(f"a loop goes over messages, not {rest!r}")
                loops += 1
                nodes.append(Loop(m[1], Field(("messages",)), body("endfor")[0]))
            elif word == "if":
                branches, tag = [], content
                while tag.split(" ")[0] in ("if", "elif"):
                    condition = _Expression(tag.partition(" ")[2], filters).whole()
                    inner, tag = body("elif", "else", "endif")
                    branches.append((condition, inner))
                if tag == "else":
                    branches.append((Constant(True), body("endif")[0]))
                nodes.append(Choose(tuple(branches)))
            else:
                raise TemplateError(f"unexpected tag {content!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    tree = body()[0]
    if loops > 1:
        raise TemplateError("messages are read once, so a template has one loop over them")
    return tree


def fold(node: Any, functions: dict[str, Callable]) -> Any:
    """The tree with everything worked out that does not depend on a conversation."""
    if isinstance(node, Apply):
        args = tuple(fold(a, functions) for a in node.args)
        return Constant(functions[node.name](*(a.value for a in args))) if all(isinstance(a, Constant) for a in args) else Apply(node.name, args)
    if isinstance(node, Show):
        return Show(fold(node.value, functions))
    if isinstance(node, Loop):
        return Loop(node.name, node.over, fold(node.body, functions))
    if isinstance(node, Generation):
        return Generation(fold(node.body, functions))
    if isinstance(node, Choose):
        branches = []
        for condition, inner in node.branches:
            condition = fold(condition, functions)
            if not isinstance(condition, Constant) or condition.value:
                branches.append((condition, fold(inner, functions)))
            if isinstance(condition, Constant) and condition.value:
                break
        return Choose(tuple(branches))
    if isinstance(node, tuple):
        nodes: list[Any] = []
        for child in (fold(n, functions) for n in node):
            if isinstance(child, Choose) and (not child.branches or isinstance(child.branches[0][0], Constant)):
                inner = child.branches[0][1] if child.branches else ()
            else:
                inner = (child,)
            for n in inner:  # neighbouring texts become one
                constant = isinstance(n, Show) and isinstance(n.value, Constant)
                if constant and nodes and isinstance(nodes[-1], Show) and isinstance(nodes[-1].value, Constant):
                    nodes[-1] = Show(Constant(_text(nodes[-1].value.value) + _text(n.value.value)))
                elif not constant or _text(n.value.value):
                    nodes.append(n)
        return tuple(nodes)
    return node


def _value(node: Any, functions: dict[str, Callable]) -> Value:
    """A closure that works out an expression from the names in scope."""
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Apply):
        apply, args = functions[node.name], [_value(a, functions) for a in node.args]
        if len(args) == 1:
            return lambda names: apply(args[0](names))
        return lambda names: apply(args[0](names), args[1](names))
    first, *fields = node.path

    def look_up(names: Names) -> Any:
        value = names.get(first)
        for field in fields:
            value = value.get(field) if isinstance(value, dict) else None
        return value
    return look_up


def _writer(node: Any, functions: dict[str, Callable], learn: bool = False) -> Callable[[Names], Iterator[Piece]]:
    """A closure that writes a node's pieces for the names in scope."""
    if isinstance(node, tuple):
        parts = [_writer(n, functions, learn) for n in node]

        def write_all(names: Names) -> Iterator[Piece]:
            for part in parts:
                yield from part(names)
        return write_all
    if isinstance(node, Show):
        value = _value(node.value, functions)
        return lambda names: iter([(_text(value(names)), learn)])
    if isinstance(node, Generation):
        return _writer(node.body, functions, True)
    if isinstance(node, Choose):
        branches = [(_value(c, functions), _writer(b, functions, learn)) for c, b in node.branches]

        def write_first(names: Names) -> Iterator[Piece]:
            return next((write(names) for holds, write in branches if holds(names)), iter(()))
        return write_first
    body = _writer(node.body, functions, learn)

    def write_each(names: Names) -> Iterator[Piece]:
        messages = iter(names["messages"])
        message, first = next(messages, None), True
        while message is not None:
            following = next(messages, None)
            yield from body({**names, node.name: message, "loop": {"first": first, "last": following is None}})
            yield None
            message, first = following, False
    return write_each


def compiled(source: str, filters: dict[str, Callable[[Any], Any]] | None = None) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function that renders a conversation, given as its messages in order.

    It reads the messages as it goes and yields ``(text, learned)`` pieces, with None
    after each message, so a conversation of any length needs the memory of two
    messages.  ``filters`` are added to those of the language.  Unknown names and
    fields, and nulls, are written as nothing.
    """
    filters = FILTERS | (filters or {})
    functions = OPERATORS | {f"|{name}": f for name, f in filters.items()}
    write = _writer(fold(parse(source, filters), functions), functions)
    return lambda messages: write({"messages": messages})
