"""Render conversations with a small, sandboxed template language.

A template is parsed into a syntax tree, constant parts are folded, and what is left becomes
nested Python functions that write a conversation.  Templates see nothing but the conversation:
they read fields of turns and apply the listed filters; there are no calls and no attributes.

    {{ value }}  {% for t in turns %} ... {% endfor %}
    {% if a == "x" and not b %} ... {% elif c %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     text that bears loss

Values are strings, numbers, names, ``turn.field``, ``loop.first``, ``loop.last``,
``loop.index``, ``a ~ b`` (joined text), comparisons and ``value | filter``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches

OPEN, ROLE_END, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat formats use to steer a model; texts must not be able to write them.
CONTROLS = (OPEN, ROLE_END, CLOSE, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
            "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
MARK = "␛"  # the visible symbol for "escape"
UNSAFE = re.compile(f"{MARK}|(?=" + "|".join(map(re.escape, CONTROLS)) + ")(.)", re.S)
ESCAPED = re.compile(f"{MARK}([me])")
TEMPLATE = ("{% for t in turns %}" + OPEN + "{{ t.role | escape }}" + ROLE_END
            + '{% if t.role == "assistant" %}{% generation %}{{ t.text | escape }}'
            "{% endgeneration %}{% else %}{{ t.text | escape }}{% endif %}" + CLOSE + "\n"
            "{% endfor %}")


def escape(text: str) -> str:
    """Break up every control string; :func:`unescape` gives the text back."""
    return UNSAFE.sub(lambda m: m[1] + MARK + "e" if m[1] else MARK + "m", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: MARK if m[1] == "m" else "", text)


FILTERS: dict[str, Callable] = {"escape": escape, "trim": str.strip, "upper": str.upper,
                                "lower": str.lower, "length": len}
TAGS = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}|\{#.*?#\}", re.S)
WORDS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[|~.()]))""")


class TemplateError(ValueError):
    pass


# Syntax tree: ("text", s), ("out", value), ("for", name, value, body), ("if", test, body, other)
# and ("generation", body); values are ("const", x), ("name", n), ("field", value, n),
# ("filter", value, n), ("not", value) and (operator, left, right).

class _Values:
    """Parser of one expression, by rising precedence: or, and, not, comparison, ~, filter."""

    def __init__(self, source: str):
        self.words, at = [], 0
        while source[at:].strip():
            m = WORDS.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.words.append(m.groups())
            at = m.end()
        self.at = 0

    def next_is(self, *words: str) -> str | None:
        here = self.words[self.at] if self.at < len(self.words) else (None,) * 4
        found = here[2] or here[3]
        if found in words:
            self.at += 1
            return found
        return None

    def whole(self) -> tuple:
        value = self.either()
        if self.at < len(self.words):
            raise TemplateError(f"unexpected {self.words[self.at]}")
        return value

    def either(self) -> tuple:
        left = self.both()
        while self.next_is("or"):
            left = ("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.denied()
        while self.next_is("and"):
            left = ("and", left, self.denied())
        return left

    def denied(self) -> tuple:
        return ("not", self.denied()) if self.next_is("not") else self.compared()

    def compared(self) -> tuple:
        left = self.joined()
        if sign := self.next_is("==", "!="):
            left = (sign, left, self.joined())
        return left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.next_is("~"):
            left = ("~", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        value = self.single()
        while sign := self.next_is("|", "."):
            name = self.name()
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = ("filter" if sign == "|" else "field", value, name)
        return value

    def name(self) -> str:
        if self.at < len(self.words) and self.words[self.at][2]:
            self.at += 1
            return self.words[self.at - 1][2]
        raise TemplateError("a name is missing")

    def single(self) -> tuple:
        if self.next_is("("):
            value = self.either()
            if not self.next_is(")"):
                raise TemplateError("a bracket is not closed")
            return value
        if self.at < len(self.words):
            string, number, _, _ = self.words[self.at]
            if string or number:
                self.at += 1
                return ("const", string[1:-1] if string else int(number))
        return ("name", self.name())


def parse(source: str) -> list[tuple]:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for m in TAGS.finditer(source):
        pieces += [("text", source[at:m.start()]), ("tag", m[1]) if m[1] is not None else
                   ("out", m[2]) if m[2] is not None else ("text", "")]
        at = m.end()
    pieces = [p for p in [*pieces, ("text", source[at:])] if p != ("text", "")][::-1]

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while pieces:
            kind, piece = pieces.pop()
            if kind == "text":
                nodes.append(("text", piece))
            elif kind == "out":
                nodes.append(("out", _Values(piece).whole()))
            else:
                word, _, rest = piece.partition(" ")
                if word in ends:
                    return nodes, piece
                if word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest.strip())):
                    nodes.append(("for", m[1], _Values(m[2]).whole(), body("endfor")[0]))
                elif word == "generation":
                    nodes.append(("generation", body("endgeneration")[0]))
                elif word == "if":
                    nodes.append(branch(rest))
                else:
                    raise TemplateError(f"unexpected tag {piece!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def branch(test: str) -> tuple:
        then, end = body("elif", "else", "endif")
        other = ([branch(end.partition(" ")[2])] if end.startswith("elif")
                 else body("endif")[0] if end == "else" else [])
        return ("if", _Values(test).whole(), then, other)

    return body()[0]


def fold(node: tuple | list) -> tuple | list:
    """Work out constant values, drop dead branches and join neighbouring texts."""
    if isinstance(node, list):
        out: list[tuple] = []
        for n in map(fold, node):
            for part in n if isinstance(n, list) else [n]:
                if part[0] == "text" and out and out[-1][0] == "text":
                    out[-1] = ("text", out[-1][1] + part[1])
                else:
                    out.append(part)
        return out
    node = tuple(fold(x) if isinstance(x, (tuple, list)) else x for x in node)
    kind = node[0]
    if kind == "out" and node[1][0] == "const":
        return ("text", _shown(node[1][1]))
    if kind == "if" and node[1][0] == "const":
        return node[2] if node[1][1] else node[3]
    constant = [x[0] == "const" for x in node[1:] if isinstance(x, tuple)]
    if kind in ("~", "==", "!=", "and", "or", "not", "filter") and all(constant):
        return ("const", value(node)({}))
    return node


def _shown(x: object) -> str:
    return "" if x is None else str(x)


def value(node: tuple) -> Callable[[dict], object]:
    """A function that works out an expression in a scope."""
    kind, *rest = node
    if kind == "const":
        return lambda scope, x=rest[0]: x
    if kind == "name":
        return lambda scope, n=rest[0]: scope.get(n)
    left = value(rest[0])
    if kind == "field":
        return lambda scope, n=rest[1]: (left(scope) or {}).get(n)
    if kind == "filter":
        apply = FILTERS[rest[1]]
        return lambda scope: apply(_shown(left(scope)))
    if kind == "not":
        return lambda scope: not left(scope)
    right = value(rest[1])
    return {"~": lambda scope: _shown(left(scope)) + _shown(right(scope)),
            "==": lambda scope: left(scope) == right(scope),
            "!=": lambda scope: left(scope) != right(scope),
            "and": lambda scope: left(scope) and right(scope),
            "or": lambda scope: left(scope) or right(scope)}[kind]


class Output:
    """Text written so far and the spans of it that bear loss."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


Writer = Callable[[dict, Output], None]


def writer(nodes: list[tuple]) -> Writer:
    """One function that writes all nodes in a scope."""
    steps = [_step(n) for n in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)
    return steps[0] if len(steps) == 1 else run


def _step(node: tuple) -> Writer:
    kind = node[0]
    if kind == "text":
        return lambda scope, out: out.write(node[1])
    if kind == "out":
        shown = value(node[1])
        return lambda scope, out: out.write(_shown(shown(scope)))
    if kind == "if":
        test, then, other = value(node[1]), writer(node[2]), writer(node[3])
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    if kind == "generation":
        inner = writer(node[1])

        def marked(scope: dict, out: Output) -> None:
            start = out.size
            inner(scope, out)
            out.spans.append((start, out.size))
        return marked
    name, items, inner = node[1], value(node[2]), writer(node[3])

    def repeat(scope: dict, out: Output) -> None:
        rows = items(scope) or []
        for i, item in enumerate(rows):
            loop = {"index": i + 1, "first": i == 0, "last": i == len(rows) - 1}
            inner({**scope, name: item, "loop": loop}, out)
    return repeat


@lru_cache(16)
def compiled(template: str) -> Writer:
    return writer(fold(parse(template)))


def render(template: str, turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (start, end) that bear loss."""
    out = Output()
    compiled(template)({"turns": turns}, out)
    return "".join(out.parts), out.spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that :data:`TEMPLATE` wrote."""
    turns = []
    for turn in formatted.split(OPEN)[1:]:
        role, _, text = turn.partition(ROLE_END)
        turns.append((unescape(role), unescape(text[:text.rindex(CLOSE)])))
    return turns


def formatted_conversations(turns: DataFrame, template: str = TEMPLATE, conv_id: str = "conv_id",
                            turn: str = "turn", role: str = "role", text: str = "text"
                            ) -> DataFrame:
    """One row per conversation: conv_id, formatted text and the spans of it that bear loss.

    Turns are in order of their number; ties are in order of role and text, and repeated rows
    are repeated turns.  Null roles and texts count as empty, a null id is a conversation of its
    own.  Rows are sorted on their way to a task, which holds one conversation at a time: what
    must fit is the text it writes.
    """
    compiled(template)
    rows = (bounded_batches(turns).select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
                         F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[dict] = []
        current = None

        def table(done: list[tuple]) -> pd.DataFrame:
            ids, texts, spans = zip(*done)
            return pd.DataFrame({"conv_id": pd.array(ids, "Int64"), "formatted": texts,
                                 "loss_spans": [[{"start": s, "end": e} for s, e in x]
                                                for x in spans]})

        for batch in batches:
            done = []
            for c, r, t in zip(batch["conv_id"], batch["role"], batch["text"]):
                c = None if pd.isna(c) else int(c)
                if held and c != current:
                    done.append((current, *render(template, held)))
                    held = []
                current = c
                held.append({"role": r, "text": t})
            if done:
                yield table(done)
        if held:
            yield table([(current, *render(template, held))])

    return rows.select("conv_id", "role", "text").mapInPandas(
        write, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")
