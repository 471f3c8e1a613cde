"""A small template language for chat text, compiled to Python closures.

``{{ value }}`` inserts a value, ``{% for x in list %}``, ``{% if ... %}`` with
``elif`` and ``else``, and ``{% generation %}`` mark blocks; each is closed by
``{% end... %}``.  Expressions know strings, whole numbers, names, ``x.field``,
``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and parentheses.  There are no calls and no
access to Python attributes, so a template reaches nothing but its inputs.

Inserted values are escaped: a control string inside one is broken up in a way
that ``unescape`` takes back.  What the template itself says is not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """The template can't be compiled."""


class Const(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Field(NamedTuple):
    of: Any
    name: str


class Op(NamedTuple):
    sign: str
    args: tuple


class Text(NamedTuple):
    text: str


class Insert(NamedTuple):
    value: Any


class For(NamedTuple):
    name: str
    over: Any
    body: list


class If(NamedTuple):
    test: Any
    body: list
    other: list


class Generation(NamedTuple):
    body: list


_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+.()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}

_APPLY: dict[str, Callable] = {
    "+": lambda a, b: a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


class _Expression:
    """Recursive descent over the tokens of one expression; constants are folded on the way."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()

    def parse(self):
        found = self.level(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return found

    def take(self, *signs: str) -> str | None:
        if self.tokens and self.tokens[0][0] != 1 and self.tokens[0][1] in signs:
            return self.tokens.pop(0)[1]
        return None

    def level(self, n: int):
        if n == len(_LEVELS):
            return self.single()
        left = self.level(n + 1)
        while sign := self.take(*_LEVELS[n]):
            left = folded(sign, left, self.level(n + 1))
        return left

    def single(self):
        if self.take("not"):
            return folded("not", self.single())
        if self.take("("):
            found = self.level(0)
            if not self.take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return found
        if not self.tokens:
            raise TemplateError(f"incomplete: {self.source!r}")
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if kind == 2:
            return Const(int(text))
        if kind != 3:
            raise TemplateError(f"unexpected {text!r} in {self.source!r}")
        found = Name(text)
        while self.take("."):
            if not self.tokens or self.tokens[0][0] != 3:
                raise TemplateError(f"missing field name in {self.source!r}")
            found = Field(found, self.tokens.pop(0)[1])
        return found


def folded(sign: str, *args):
    """The operation, or its value if all its operands are constant."""
    if all(isinstance(a, Const) for a in args):
        try:
            return Const(_APPLY[sign](*(a.value for a in args)))
        except TypeError as error:
            raise TemplateError(str(error)) from error
    return Op(sign, args)


def parse(source: str) -> list:
    """The syntax tree, with constant text merged and branches that can't run left out."""
    parts, at = [], 0
    for m in _TAG.finditer(source):
        parts += [("text", source[at : m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    parts.append(("text", source[at:]))

    def block(*ends: str) -> tuple[list, str]:
        out: list = []

        def say(text: str) -> None:
            if out and isinstance(out[-1], Text):
                text = out.pop().text + text
            if text:
                out.append(Text(text))

        def add(nodes: list) -> None:
            for node in nodes:
                say(node.text) if isinstance(node, Text) else out.append(node)

        while parts:
            kind, text = parts.pop(0)
            word, _, rest = text.partition(" ")
            if kind == "text":
                say(text)
            elif kind == "value":
                value = _Expression(text).parse()
                say(str(value.value)) if isinstance(value, Const) else out.append(Insert(value))
            elif word in ends:
                return out, text
            elif word == "for":
                m = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.*)", rest.strip(), re.DOTALL)
                if not m:
                    raise TemplateError(f"can't read {text!r}")
                out.append(For(m[1], _Expression(m[2]).parse(), block("endfor")[0]))
            elif word == "if":
                add(branch(rest))
            elif word == "generation":
                out.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {text!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return out, ""

    def branch(test: str) -> list:
        value = _Expression(test).parse()
        body, end = block("elif", "else", "endif")
        other = branch(end[5:]) if end.startswith("elif") else block("endif")[0] if end == "else" else []
        if isinstance(value, Const):
            return body if value.value else other
        return [If(value, body, other)]

    return block()[0]


class Rendered(NamedTuple):
    """Formatted text, and the spans of it (in code points) that a model is to learn."""

    text: str
    spans: list[tuple[int, int]]


class _Page:
    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


class ChatTemplate:
    """A compiled template.  ``controls`` are the strings that only the template may write."""

    def __init__(self, source: str, controls: Sequence[str]):
        if any("\\" in c or len(c) < 2 for c in controls):
            raise TemplateError("a control string has two characters or more and no backslash")
        # Broken up after its first character, wherever one starts, overlapping ones included.
        self._broken = re.compile("(?=" + "|".join(map(re.escape, controls)) + ")(.)", re.DOTALL) if controls else None
        self.tree = parse(source)
        self._run = self._block(self.tree)

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        return self._broken.sub(r"\1\\-", text) if self._broken else text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\([\\-])", lambda m: m[1] if m[1] == "\\" else "", text)

    def _value(self, node) -> Callable[[dict], Any]:
        if isinstance(node, Const):
            return lambda names: node.value
        if isinstance(node, Name):
            return lambda names: names.get(node.name)
        if isinstance(node, Field):
            of = self._value(node.of)
            return lambda names: x.get(node.name) if isinstance(x := of(names), dict) else None
        apply, args = _APPLY[node.sign], [self._value(a) for a in node.args]
        return lambda names: apply(*(a(names) for a in args))

    def _block(self, nodes: list) -> Callable[[dict, _Page], None]:
        steps = [self._step(node) for node in nodes]

        def run(names: dict, page: _Page) -> None:
            for step in steps:
                step(names, page)

        return run

    def _step(self, node) -> Callable[[dict, _Page], None]:
        if isinstance(node, Text):
            return lambda names, page: page.write(node.text)
        if isinstance(node, Insert):
            value = self._value(node.value)
            return lambda names, page: page.write(self.escape("" if (x := value(names)) is None else str(x)))
        if isinstance(node, If):
            test, body, other = self._value(node.test), self._block(node.body), self._block(node.other)
            return lambda names, page: (body if test(names) else other)(names, page)
        if isinstance(node, For):
            over, each = self._value(node.over), self._block(node.body)

            def loop(names: dict, page: _Page) -> None:
                for x in over(names) or ():
                    each({**names, node.name: x}, page)

            return loop
        inner = self._block(node.body)

        def marked(names: dict, page: _Page) -> None:
            start = page.size
            inner(names, page)
            page.spans.append((start, page.size))

        return marked

    def render(self, **names) -> Rendered:
        page = _Page()
        self._run(names, page)
        return Rendered("".join(page.parts), page.spans)
