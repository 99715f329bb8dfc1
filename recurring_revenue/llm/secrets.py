"""Secret scans: rules found through a trigram index of the texts.

A Boolean query over trigrams is derived from each rule's regular expression:
text that matches must contain them. Each slice of texts gets an inverted
index, a posting for each trigram that the rules ask for, and a rule's regular
expression runs only on the texts left after its postings are intersected. A
rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from recurring_revenue.llm.batches import carried, text_slices, texts_of

# Strings followed at once through one expression; beyond this many, what is
# known so far becomes a clause and collection starts anew.
MOST_STRINGS = 256

# All of the clauses must hold; a clause holds if all trigrams of one of its
# alternatives occur.
TrigramQuery = list[frozenset[frozenset[str]]]


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if `value_group` has at least
    `min_length` characters; one that fails still uses up its text."""

    kind: str
    pattern: str
    ignore_case: bool = False
    value_group: int = 0
    min_length: int = 1

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True,
        value_group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    # Runs of at least 16 are the runs of any length that are long enough.
    Rule("hex", r"[0-9a-f]{16,}"),
)

# What stands between the lines of a key, also inside a quoted string.
_GAP = r"""(?:\\[nrt]|[\s"'\\,>|#*])"""
_BASE64 = "[A-Za-z0-9+/=]"
_KEY_LABEL = "[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
# All up to the END line, unless another block begins or ends before it.
_TO_END_LINE = rf"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END {_KEY_LABEL}"
# Without an END line: headers, then base64 text. Its pieces are long or, if no
# blank line comes before them, have a digit or sign or fill a line.
_TO_END_OF_BASE64 = (
    rf"(?:{_GAP}*+(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash|MessageID): [^\r\n\\]*+)*+"
    rf"(?:{_GAP}*+{_BASE64}{{24,}}+"
    rf"|(?!\s*\n\s*\n)(?:{_GAP}*+(?=[A-Za-z]*[0-9+/=]){_BASE64}++"
    rf"|(?![^\S\n]*[A-Za-z]){_GAP}*+{_BASE64}++(?=[^\S\n]*(?:[\n\"'\\]|\Z))))*+"
)

MORE_RULES = (
    Rule("private_key", rf"-----BEGIN {_KEY_LABEL}(?:{_TO_END_LINE}|{_TO_END_OF_BASE64})"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("bearer", r"bearer [A-Za-z0-9._~+/-]{20,}", ignore_case=True),
)


def trigram_query(pattern: str) -> TrigramQuery:
    """The trigrams, in lower case, that any match of a pattern contains."""
    clauses: TrigramQuery = []

    def close(strings: set[str]) -> None:
        """Every match contains one of these strings."""
        if strings and all(len(s) >= 3 for s in strings):
            options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append(frozenset(o for o in options if not any(p < o for p in options)))

    def folded(character: int) -> str:
        return chr(character).lower() if character < 128 else chr(character)

    def strings_of(items) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        found = {""}
        for code, value in items:
            if code is op.LITERAL:
                more = {folded(value)}
            elif code is op.IN and value[0][0] is not op.NEGATE and all(c is op.LITERAL for c, _ in value):
                more = {folded(v) for _, v in value}
            elif code is op.SUBPATTERN:
                more = strings_of(value[3])
            elif code is op.BRANCH:
                parts = [strings_of(b) for b in value[1]]
                more = None if None in parts else set().union(*parts)
            elif code is op.MAX_REPEAT and value[1] == 1:
                more = strings_of(value[2])
                if more is not None and value[0] == 0:
                    more = more | {""}
            else:
                more = None
            if more is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in more}
        return found

    def walk(items) -> None:
        run = {""}
        for item in items:
            more = strings_of([item])
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = {a + b for a in run for b in more}
                continue
            close(run)
            run = more or {""}
            code, value = item
            if more is None and code is op.SUBPATTERN:
                walk(value[3])
            elif more is None and code is op.MAX_REPEAT and value[0] >= 1:
                walk(value[2])
        close(run)

    walk(_parser.parse(pattern))
    return clauses


class TrigramIndex:
    """Postings of a slice of texts: for a trigram, which texts contain it in
    any case. A posting is made when a rule first asks for it."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = pc.ascii_lower(texts)
        self.posting = functools.cache(self._posting)

    def _posting(self, trigram: str) -> np.ndarray:
        return pc.match_substring(self.texts, trigram).to_numpy(zero_copy_only=False)

    def candidates(self, query: TrigramQuery) -> np.ndarray:
        """Positions of the texts that satisfy the query; all without clauses."""
        left = np.ones(len(self.texts), bool)
        for clause in query:
            options = [functools.reduce(np.logical_and, map(self.posting, sorted(o))) for o in clause]
            left &= functools.reduce(np.logical_or, options)
        return np.flatnonzero(left)


def find_secrets(
    docs: DataFrame,
    rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The id column, the `keep` columns and spans of every document: an array
    of (kind, start, end) in code points, end exclusive, by start and then in
    rule order.

    Matches of a kind are leftmost and do not overlap. A missing or empty text
    has no spans. If `keep` names the text, it comes with each span replaced
    by its kind in brackets; where spans overlap, the first covers all. A
    missing text stays missing. Every row gives a row.
    """
    names = [id_col, *(c for c in keep if c not in (id_col, text_col)), text_col]
    masks, at = text_col in keep, len(names) - 1
    queries = [trigram_query(r.pattern) for r in rules]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [r.compiled() for r in rules]
        for batch in text_slices(batches, at):
            texts = texts_of(batch, at)
            index = TrigramIndex(pa.array(texts, pa.large_string()))
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for i in index.candidates(query).tolist():
                    for m in pattern.finditer(texts[i]):
                        if m.end(rule.value_group) - m.start(rule.value_group) >= rule.min_length:
                            found[i].append((m.start(), order, m.end()))
            spans = [[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(f)] for f in found]
            columns = batch.columns[:at]
            if masks:
                missing = batch.column(at).is_null().to_numpy(zero_copy_only=False)
                masked = [masked_text(t, s) if s else t for t, s in zip(texts, spans)]
                columns.append(pa.array(masked, pa.string(), mask=missing))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(span))], [*names[: len(columns)], "spans"])

    schema = carried(docs, names if masks else names[:at])
    return docs.select(*names).mapInArrow(scan, schema + ", spans array<struct<kind:string,start:bigint,end:bigint>>")


def masked_text(text: str, spans: list[dict]) -> str:
    """A text with its secrets replaced; spans come ordered by start."""
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"[{s['kind']}]"]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]
