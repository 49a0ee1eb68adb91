"""Credentials in text, found by one automaton for all rules.

Every rule is a head (such as ``token =``) followed by a run of secret bytes.
All rules are compiled together, so a text is read once, byte by byte, however
many rules there are.  When a rule fires, its head is read backwards to find
where the match begins, and the run is followed to its end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property
from operator import length_hint

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import automaton
from commentflow.session import read_table, ship_package

MARK = "<secret>"
_FOUND = "array<struct<kind:string,start:int,end:int,secret:int>>"


@dataclass(frozen=True)
class Rule:
    """``head`` then one or more bytes of class ``run``; matches with fewer than
    ``least`` run bytes are dropped, but nothing inside them matches again.
    With ``tail``, what follows the head must begin with that expression, and its
    longest match is the secret; ``run`` then has the bytes that it may start with."""

    kind: str
    head: str
    run: str
    least: int
    ignore_case: bool = False
    tail: str = ""


# The inside of a private key: lines such as "Proc-Type: 4,ENCRYPTED", then lines
# of base64 without blanks, of which the last and a checksum may be short.  Line
# ends may be escaped, as in JSON strings.
_BREAK, _BASE64 = r"(\s|\\+[nrt])", "[A-Za-z0-9+/=]"
_KEY_HEADER = rf"{_BREAK}+[A-Za-z][A-Za-z0-9-]*:[^\n\\]*"
_KEY = rf"({_KEY_HEADER})*({_BREAK}+{_BASE64}{{32,}})+({_BREAK}+{_BASE64}+){{0,2}}"

# Formats of credentials as their issuers document them.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8, True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----", r"[\s\\]", 32, tail=_KEY),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """Rules compiled for scanning.  Pickles as its rules alone; a Python worker
    compiles them once for all its tasks."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules

    def __reduce__(self):
        return scanner_for, (self.rules,)

    @cached_property
    def combined(self) -> list:
        """Fires at the first run byte after a head; without a head, only when
        the run is long enough to be kept."""
        parts = [
            automaton.parse(rule.head, rule.ignore_case) if rule.head else None for rule in self.rules
        ]
        runs = [automaton.parse(rule.run) for rule in self.rules]
        nodes = [("seq", [head, run]) if head else ("rep", run, rule.least, None) for rule, head, run in zip(self.rules, parts, runs)]
        return automaton.build(nodes, anywhere=True).linked_rows()

    @cached_property
    def heads(self) -> list[automaton.Automaton | None]:
        return [automaton.build([automaton.backwards(automaton.parse(r.head, r.ignore_case))], anywhere=False) if r.head else None for r in self.rules]

    @cached_property
    def tails(self) -> list[automaton.Automaton | None]:
        return [automaton.build([automaton.parse(r.tail)], anywhere=False) if r.tail else None for r in self.rules]

    @cached_property
    def runs(self) -> list[bytes]:
        return [bytes(sorted(automaton.parse(rule.run)[1][0][1])) for rule in self.rules]

    def scan(self, data: bytes) -> list[tuple[int, int, int, int]]:
        """Matches as (start, rule number, end, start of the secret) in bytes.

        Per rule they are the leftmost ones that don't overlap.
        """
        found: list[tuple[int, int, int, int]] = []
        free_from = [0] * len(self.rules)
        state, rest = self.combined, iter(data)
        while True:
            try:
                for byte in rest:
                    state = state[byte]
            except TypeError:  # the state before this byte accepts
                self._fire(data, state.rules, len(data) - length_hint(rest) - 2, free_from, found)
                state = state.row[byte]
                continue
            if isinstance(state, automaton.Accepting):
                self._fire(data, state.rules, len(data) - 1, free_from, found)
            return sorted(found)

    def _fire(self, data: bytes, rules: tuple[int, ...], at: int, free_from: list[int], found: list) -> None:
        """Add the matches of ``rules`` that the byte ``at`` completes."""
        for rule in rules:
            if at >= free_from[rule]:
                match = self._match(data, rule, at, free_from[rule])
                if match:
                    free_from[rule] = match[2]
                    if match[2] - match[3] >= self.rules[rule].least:
                        found.append(match)

    def _match(self, data: bytes, rule: int, at: int, floor: int) -> tuple[int, int, int, int] | None:
        """The match of ``rule`` whose firing byte is ``at``, from ``floor`` on."""
        head = self.heads[rule]
        if head is None:
            secret = start = at + 1 - self.rules[rule].least
            if start < floor:
                return None
        else:
            secret, start, state = at, None, head.start
            for back in range(at - 1, floor - 1, -1):
                state = head.table[state + data[back]]
                if state == head.dead:
                    break
                if state >= head.accepting:
                    start = back
            if start is None:
                return None
        end, run, tail = at + 1, self.runs[rule], self.tails[rule]
        if tail is not None:
            state, end = tail.start, None
            for i in range(at, len(data)):
                state = tail.table[state + data[i]]
                if state == tail.dead:
                    break
                if state >= tail.accepting:
                    end = i + 1
            return None if end is None else (start, rule, end, secret)
        while end < len(data):
            piece = data[end : end + 1024]
            more = len(piece) - len(piece.lstrip(run))
            end += more
            if more < len(piece):
                break
        return start, rule, end, secret

    def spans(self, data: bytes | None) -> list[dict]:
        """Matches in code points, by start and then by the order of the rules."""
        found, at, characters = [], 0, 0
        matches = self.scan(data or b"")
        places = {}
        for edge in sorted({edge for start, _, end, secret in matches for edge in (start, end, secret)}):
            characters += len(data[at:edge].decode("utf-8", "replace"))
            at, places[edge] = edge, characters
        for start, rule, end, secret in matches:
            found.append({"kind": self.rules[rule].kind, "start": places[start], "end": places[end], "secret": places[secret]})
        return found


@cache
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def with_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: kind, start, end (exclusive) of every match in ``text``
    and where its secret part starts, all in code points.

    A null text holds none; an old ``secrets`` column is replaced.
    """
    scanner = scanner_for(rules)
    fields = [("kind", pa.string()), *[(name, pa.int32()) for name in ("start", "end", "secret")]]

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.spans(text) for text in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.struct(fields)))

    return documents.withColumn("secrets", scan.asNondeterministic()("text"))


def redact(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = MARK) -> DataFrame:
    """Replace the secret part of every match in ``text`` by ``mark``.

    The name before a secret stays (``token = "<secret>"``).  Secrets found by
    several rules are replaced once.  Other columns and texts do not change.
    """
    scanner = scanner_for(rules)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            pieces, at = [], 0
            for secret, end in sorted((secret, end) for _, _, end, secret in scanner.scan(text or b"")):
                if secret >= at:
                    pieces += [text[at:secret], mark.encode()]
                at = max(at, end)
            out.append(b"".join([*pieces, text[at:]]) if pieces else text)
        return pa.array(out, pa.binary()).cast(pa.string())

    return documents.withColumn("text", clean.asNondeterministic()("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three base kinds,
    and all spans as ``kind:start:end`` joined by commas.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans.
    """
    ship_package(spark)
    found = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
