"""Credentials in texts: fixed patterns, and tokens in the format of known credentials.

Three patterns find assigned passwords and keys, access key ids and long hex
strings. Their finds are the labelled examples from which a probabilistic automaton
is learned for each kind: the examples' prefix tree is folded by merging states
whose continuations are statistically alike. Every other long token is then scored
by how likely the automata produce it, against a character model of ordinary
tokens, and reported as ``format`` if its likelihood is that of a real example."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table, slices, written

# Credential patterns, in the order in which spans that start together are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")
SHORTEST_ASSIGNED = 6
HEX_ONLY = re.compile(r"[0-9a-f]+")
CAPITALS = re.compile(r"[0-9A-Z]+")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}+(?![A-Za-z0-9+/_=@-])")
SAMPLE = 2_000        # examples of each kind, and ordinary tokens, that training reads at most
LONGEST_EXAMPLE = 256  # characters of the tokens that training reads; longer ones are scored all the same
BEGINNING = 4         # characters that a format's tokens may all begin with: ghp_, AKIA
FEWEST = 5            # and examples
COMMON = 0.05         # share of a kind's examples that makes a beginning part of the format
REMEMBERED = 1 << 16  # tokens whose score a worker keeps at hand
ALIKE = 0.05          # error allowed in the test that merges two states
LIKE_EXAMPLES = 0.02  # share of the examples that the least likely accepted token still beats
END = "$"

Span = tuple[int, int, int]  # start, kind, end


def base_spans(text: str) -> list[Span]:
    """Leftmost finds of each fixed pattern, in code points, by start and kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def shape(token: str, beginnings: frozenset[str] = frozenset()) -> str:
    """The token with each character replaced by the class it is drawn from. Digits
    belong to the letters around them if those are all a-f or all capitals. One of the
    known ``beginnings`` is kept as it is, in signs that no class has."""
    if token[:BEGINNING] in beginnings:
        return "".join(chr(0xE000 + ord(c)) for c in token[:BEGINNING]) + shape(token[BEGINNING:])
    if token.isdigit():
        return "9" * len(token)
    if HEX_ONLY.fullmatch(token):
        return "h" * len(token)
    if CAPITALS.fullmatch(token):
        return "K" * len(token)
    return "".join("9" if c.isdigit() else "z" if c.islower() else "A" if c.isupper() else c for c in token)


@dataclass
class Automaton:
    """Log probability and target of each state's steps; the least likelihood for
    each character at which a token counts as one of the format."""

    steps: list[dict[str, tuple[float, int]]]
    least: float = 0.0

    def likelihood(self, token: str) -> float:
        """Mean log likelihood of a character; minus infinity for a foreign format."""
        state, total = 0, 0.0
        for c in (*token, END):
            if (step := self.steps[state].get(c)) is None:
                return -math.inf
            total += step[0]
            state = step[1]
        return total / (len(token) + 1)


def infer_automaton(examples: list[str]) -> Automaton:
    """Folds the prefix tree of ``examples``. States are taken breadth-first, and each
    joins the first kept state whose step frequencies, here and below, agree with its
    own within Hoeffding's bound."""
    counts: list[Counter] = [Counter()]
    after: list[dict[str, int]] = [{}]
    for example in examples:
        at = 0
        for c in (*example, END):
            counts[at][c] += 1
            if c != END and c not in after[at]:
                after[at][c] = len(after)
                counts.append(Counter())
                after.append({})
            at = after[at].get(c, at)
    width = math.sqrt(0.5 * math.log(2 / ALIKE))

    def agree(a: int, b: int) -> bool:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = counts[a].total(), counts[b].total()
            if not n or not m:
                continue
            most = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(counts[a][c] / n - counts[b][c] / m) > most for c in counts[a].keys() | counts[b].keys()):
                return False
            pending += [(after[a][c], x) for c, x in after[b].items() if c in after[a] and after[a][c] != x]
        return True

    def fold(a: int, b: int) -> None:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            counts[a] += counts[b]
            for c, x in after[b].items():
                if c in after[a]:
                    if after[a][c] != x:
                        pending.append((after[a][c], x))
                else:
                    after[a][c] = x

    kept, ahead = [0], deque((0, c) for c in sorted(after[0]))
    while ahead:
        source, c = ahead.popleft()
        state = after[source][c]
        if state in kept:
            continue
        for other in kept:
            if agree(other, state):
                after[source][c] = other
                fold(other, state)
                ahead.extend((k, x) for k in kept for x, to in after[k].items() if to not in kept and (k, x) not in ahead)
                break
        else:
            kept.append(state)
            ahead.extend((state, x) for x in sorted(after[state]))
    at = {state: k for k, state in enumerate(kept)}
    return Automaton([{c: (math.log(n / counts[s].total()), at[after[s][c]] if c != END else 0) for c, n in counts[s].items()} for s in kept])


@dataclass
class FormatModel:
    automata: list[Automaton]
    ordinary: dict[str, float]  # log probability of a character class after another
    beginnings: frozenset[str] = frozenset()
    known: dict[str | tuple[bool, int], bool] = field(default_factory=dict, repr=False)

    def plain(self, token: str) -> float:
        """Mean log likelihood of a character under the model of ordinary tokens."""
        marked = END + token + END
        return sum(self.ordinary.get(marked[i:i + 2], -9.0) for i in range(len(marked) - 1)) / (len(token) + 1)

    def matches(self, token: str) -> bool:
        """Whether some format is likelier than an ordinary token. Answers for short tokens
        are remembered; words of one length have one shape, so they share theirs."""
        key: str | tuple[bool, int] = token
        if token[1:].islower() and token.isalpha() and token.strip("abcdef") and token[:BEGINNING] not in self.beginnings:
            key = token[0].isupper(), len(token)
        if (answer := self.known.get(key)) is None:
            scores = [(a.likelihood(shape(token, self.beginnings)), a.least) for a in self.automata]
            best = max((score for score, least in scores if score >= least), default=-math.inf)
            answer = best > self.plain(shape(token)) if best > -math.inf else False
            if len(token) <= LONGEST_EXAMPLE:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[key] = answer
        return answer

    def spans(self, text: str) -> list[Span]:
        """The fixed patterns' spans and, apart from them, tokens of a known format."""
        base = base_spans(text)
        # Distinct tokens first: hardly any text holds one of a known format.
        if not self.automata or not any(map(self.matches, set(CANDIDATE.findall(text)))):
            return base
        return sorted(base + [(m.start(), 3, m.end()) for m in _apart(text, base) if self.matches(m[0])])


def _apart(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Candidate tokens that touch none of the spans."""
    taken = sorted((a, b) for a, _, b in spans)
    starts = [a for a, _ in taken]
    reach = np.maximum.accumulate([b for _, b in taken]).tolist() if taken else []
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end()) if starts else 0
        if not (before and reach[before - 1] > m.start()):
            yield m


def _examples(text: str) -> Iterator[tuple[int, str]]:
    """Credentials by kind, and other tokens as kind 3."""
    spans = base_spans(text)
    if not spans:
        yield from ((3, token) for token in set(CANDIDATE.findall(text)))
        return
    for start, kind, end in spans:
        yield kind, ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
    for m in _apart(text, spans):
        yield 3, m[0]


def fit_formats(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> FormatModel:
    """Learns from about ``sample`` distinct examples of each kind, chosen by a hash
    from the whole table. Null texts hold none; without examples only the fixed
    patterns report anything."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                found = list({x for t in part.drop_null().to_pylist() for x in _examples(t) if len(x[1]) <= LONGEST_EXAMPLE})
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([v for _, v in found], pa.string())], ["kind", "value"])

    found = written(docs.select(F.col(text)).mapInArrow(examples, "kind int, value string").distinct(), "credentials")
    sizes = found.groupBy("kind").agg(F.count("*").alias("n"))  # a row for each kind
    chosen = found.join(F.broadcast(sizes), "kind").where(F.pmod(F.xxhash64("value"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * sample / F.col("n"))
    tokens: list[list[str]] = [[], [], [], []]  # about ``sample`` of each kind, none above LONGEST_EXAMPLE characters
    for r in chosen.select("kind", "value").orderBy("kind", "value").toLocalIterator():
        tokens[r.kind].append(r.value)
    begun = [(Counter(t[:BEGINNING] for t in known), COMMON * len(known)) for known in tokens[:3]]
    beginnings = frozenset(x for counts, least in begun for x, n in counts.items() if n > max(least, FEWEST))
    shapes = [[shape(t, beginnings) for t in known] for known in tokens[:3]] + [[shape(t) for t in tokens[3]]]
    automata = []
    for known in shapes[:3]:
        if known:
            automaton = infer_automaton(known)
            scores = sorted(automaton.likelihood(x) for x in known)
            automaton.least = scores[int(len(scores) * LIKE_EXAMPLES)]
            automata.append(automaton)
    pairs = Counter(m[i:i + 2] for t in shapes[3] for m in [END + t + END] for i in range(len(m) - 1))
    firsts: Counter = Counter()
    for pair, n in pairs.items():
        firsts[pair[0]] += n
    return FormatModel(automata, {pair: math.log(n / firsts[pair[0]]) for pair, n in pairs.items()}, beginnings)


def find_secrets(text: Column, model: FormatModel) -> Column:
    """array of struct(start, kind, end) for each text, in code points, by start and
    then in the order of ``KINDS``. Null and empty texts have none."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<start: long, kind: string, end: long>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [shared.value.spans(t) if t else [] for t in texts.to_pylist()]
        flat = [s for spans in found for s in spans]
        values = pa.StructArray.from_arrays(
            [pa.array([a for a, _, _ in flat], pa.int64()), pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([b for _, _, b in flat], pa.int64())],
            ["start", "kind", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)

    return find(text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The credentials in every document: counts and places."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", find_secrets(F.col("text"), fit_formats(docs)).alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "format")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"), count("format"))
