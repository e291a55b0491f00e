"""Tell a text's language by how few phrases of known text it can be cut into.

For each language a suffix automaton holds a bounded excerpt of labelled text. A text is
parsed greedily against it: each phrase is the longest match with any part of the
excerpt. Text in the excerpt's language needs few, long phrases, so phrases per character,
times the bits that point at a phrase, estimate the cross entropy; the language with the
least wins.

Texts are lower-cased, everything but letters is one space, and the symbols parsed are the
bytes of UTF-8, so that a script with thousands of letters needs no larger tables. Every text is parsed
whole, in blocks of ``BLOCK`` bytes: a block ends a phrase, at the same places for
every language, which lets NumPy parse thousands of blocks in step.

The model is fitted on a sample whose size doesn't grow with the table: for each language
``excerpts`` rows, or more where they are short, and ``excerpt_chars`` characters of each.
Every label that has a text with letters is learned. The prediction uses the text alone.

Text in none of the languages needs more phrases than the nearest language's own text. How
many that needs is measured for each language, by parsing either half of its excerpt against
the other.

Results for odd rows: null texts and texts without a letter are ``und`` with score 0;
equal scores go to the first language in alphabetical order; without any labelled text
every row is ``und``.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Rows sampled per language, and the characters taken of each.
EXCERPTS = 64
EXCERPT_CHARS = 640
#: Short texts sampled in place of a long one that a language lacks.
SHORT_TEXTS = 16
#: Added to an excerpt's length for the bits of its phrases: without it, a few words of a language would be the cheapest to point into.
LEAST_CHARS = 1024
#: Bytes of tables that a worker keeps; those of further languages are made anew for each batch.
KEPT_BYTES = 256 << 20
BLOCK = 256
#: Blocks parsed together.
STEP = 8192
#: A text is in a language if it needs at most so many times the phrases of the language's own text, and a few more, as short texts vary.
OWN_RATIO = 1.6
OWN_PHRASES = 6
#: Characters of the pieces in which excerpts are measured.
PIECE = 640

PREDICTION_TYPE = "struct<lang: string, score: double, bits: double, limit: double>"


def transitions(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """The suffix automaton of a sequence of symbols, as a table of next states by state and symbol; -1: none."""
    size = 2 * len(text) + 1
    links, lengths, arcs, last = [-1] * size, [0] * size, [{}], 0
    for symbol in text.tolist():
        new = len(arcs)
        arcs.append({})
        lengths[new] = lengths[last] + 1
        at = last
        while at >= 0 and symbol not in arcs[at]:
            arcs[at][symbol] = new
            at = links[at]
        if at < 0:
            links[new] = 0
        elif lengths[held := arcs[at][symbol]] == lengths[at] + 1:
            links[new] = held
        else:
            clone = len(arcs)
            arcs.append(dict(arcs[held]))
            lengths[clone], links[clone] = lengths[at] + 1, links[held]
            while at >= 0 and arcs[at].get(symbol) == held:
                arcs[at][symbol] = clone
                at = links[at]
            links[held] = links[new] = clone
        last = new
    table = np.full((len(arcs), n_symbols), -1, np.int32)
    for state, own in enumerate(arcs):
        table[state, list(own)] = list(own.values())
    return table


@cache
def _letters() -> np.ndarray:
    """Each code point, with a space for all but letters."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def _encode(text: str) -> np.ndarray:
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])] if len(codes) else codes
    return np.frombuffer(codes.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)


class Languages:
    """Parsers for some languages, fitted on an excerpt of each."""

    def __init__(self, excerpts: dict[str, str]):
        self.names, self.excerpts = sorted(excerpts), excerpts
        self.limits: np.ndarray | None = None
        self.bits = [math.log2(LEAST_CHARS + len(excerpts[name])) for name in self.names]
        self.tables: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.kept = 0

    def _table(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """A language's symbol for each byte, and its steps."""
        if name in self.tables:
            return self.tables[name]
        text = _encode(self.excerpts[name])
        known = np.unique(text)
        # 0: the end of a text, 1: bytes that the excerpt lacks.
        symbols = np.ones(256, np.int32)
        symbols[0] = 0
        symbols[known] = np.arange(2, len(known) + 2)
        n_symbols = len(known) + 2
        table = transitions(symbols[text], n_symbols)
        # A missing step ends the phrase, and its symbol begins the next one. Such steps are stored
        # as the complement of where they lead, and states as their row's place in the flat table.
        begin = np.maximum(table[0], 0)
        steps = np.where(table >= 0, table * n_symbols, ~(begin * n_symbols))
        steps[:, 0] = np.arange(len(table)) * n_symbols
        made = symbols, steps.astype(np.int32).ravel()
        if self.kept + made[1].nbytes <= KEPT_BYTES:
            self.tables[name] = made
            self.kept += made[1].nbytes
        return made

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per byte of each text under each language, and the number of bytes."""
        coded = [_encode(t) for t in texts]
        lengths = np.array([len(c) for c in coded], np.int64)
        n_blocks = -(-lengths // BLOCK)
        blocks = np.zeros((int(n_blocks.sum()), BLOCK), np.uint8)
        firsts = np.concatenate([[0], np.cumsum(n_blocks)])
        flat = blocks.reshape(-1)
        for first, code in zip(firsts.tolist(), coded, strict=False):
            flat[first * BLOCK : first * BLOCK + len(code)] = code
        phrases = np.zeros((len(self.names), len(blocks)), np.int32)
        steps = [(start, np.ascontiguousarray(blocks[start : start + STEP].T)) for start in range(0, len(blocks), STEP)]
        for k, name in enumerate(self.names):
            symbols, table = self._table(name)
            for start, columns in steps:
                phrases[k, start : start + STEP] = _parse(table, symbols, columns)
        totals = np.add.reduceat(np.pad(phrases, ((0, 0), (0, 1))), firsts[:-1], axis=1) if len(texts) else np.zeros((len(self.names), 0))
        lengths = np.maximum(lengths, 1)
        return (totals * np.array(self.bits)[:, None] / lengths).T, lengths

    def _own_costs(self) -> np.ndarray:
        """Bits per byte of each language's own text, outside the text that it is parsed against."""
        found = []
        for name in self.names:
            text, total, length = self.excerpts[name], 0.0, 0
            half = len(text) // 2
            for known, other in ((text[:half], text[half:]), (text[half:], text[:half])):
                costs, lengths = Languages({name: known}).costs([other[a : a + PIECE] for a in range(0, len(other), PIECE)])
                total += float(costs[:, 0] @ lengths)
                length += int(lengths.sum())
            found.append(total / max(1, length))
        return np.array(found)

    def predict(self, column: pa.Array) -> pa.Array:
        """Language, score and bits per byte of each text, and the most bits that text in the language needs."""
        if self.limits is None:
            self.limits = self._own_costs() * OWN_RATIO
        out: list[dict] = []
        rows, held = [], 0
        texts = column.to_pylist()
        for i, text in enumerate(texts):
            if text and self.names and any(map(str.isalpha, text)):
                out.append({})
                rows.append(i)
                held += len(text)
            else:
                out.append({"lang": UNDETERMINED, "score": 0.0, "bits": None, "limit": None})
            if rows and (held >= BLOCK * STEP or i + 1 == len(texts)):
                for row, cost, length in zip(rows, *self.costs([texts[r] for r in rows]), strict=True):
                    best = int(cost.argmin())
                    others = np.delete(cost, best)
                    score = float(1 - cost[best] / others.min()) if len(others) else 1.0
                    # The last phrase ends with the text, which says nothing about its language.
                    bits, limit = cost[best] - self.bits[best] / length, self.limits[best] + OWN_PHRASES * self.bits[best] / length
                    out[row] = {"lang": self.names[best], "score": score, "bits": float(bits), "limit": float(limit)}
                rows, held = [], 0
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits", pa.float64()), ("limit", pa.float64())]))


def _parse(table: np.ndarray, symbols: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The phrases of each block; ``columns`` has the blocks' first bytes, then their second ones, and so on."""
    states, ended = np.zeros(columns.shape[1], np.int32), np.ones(columns.shape[1], np.int32)
    for column in columns:
        states = table[states + symbols[column]]
        broken = states >> 31  # -1 where a phrase ended
        ended -= broken
        states ^= broken
    return ended


def fit_excerpts(documents: DataFrame, text: str = "text", lang: str = "lang", excerpts: int = EXCERPTS, excerpt_chars: int = EXCERPT_CHARS) -> dict[str, str]:
    """An excerpt of labelled text per language, from rows that the texts' hashes choose.

    Excerpts begin at a text's first letter. Those of at least half of ``excerpt_chars`` come
    first; a language with too few of them is filled up with shorter ones. The rows read of a
    language are bounded, and so is the result.
    """
    long = excerpt_chars // 2
    labelled = documents.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("draw"), F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{excerpt_chars - 1}}}", 0).alias("text"))
    labelled = labelled.where("lang is not null and text <> ''")
    drawn = labelled.select("lang", "draw", F.char_length("text").alias("chars")).withColumn("short", F.col("chars") < long)
    part = F.pmod("draw", F.when(F.col("short"), excerpts * SHORT_TEXTS).otherwise(excerpts))
    drawn = drawn.groupBy("lang", "short", part.alias("part")).agg(F.min(F.struct("draw", "chars")).alias("first")).collect()
    held, chosen = dict.fromkeys((r["lang"] for r in drawn), 0), []
    for row in sorted(drawn, key=lambda r: (r["short"], r["first"])):
        name, (draw, chars) = row["lang"], row["first"]
        if not row["short"] or held[name] < excerpts * long:
            held[name] += chars
            chosen.append((name, draw))
    if not chosen:
        return {}
    names, draws = zip(*chosen, strict=True)
    picks = documents.sparkSession.createDataFrame(pa.table({"lang": pa.array(names, pa.string()), "draw": pa.array(draws, pa.int64())}))
    # Repeated rows have one hash, and one is enough.
    rows = labelled.join(F.broadcast(picks), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text")).collect()
    texts: dict[str, list[tuple[int, str]]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append((row["draw"], row["text"]))
    return {name: " ".join(t for _, t in sorted(parts)) for name, parts in texts.items()}


def predict_language(excerpts: dict[str, str], text: Column, spark) -> Column:
    """The predicted language of each text, as ``PREDICTION_TYPE``; ``bits`` are those per byte of its letters."""
    shared = spark.sparkContext.broadcast(excerpts)
    made: list[Languages] = []

    def predict(column: pa.Array) -> pa.Array:
        if not made:
            made.append(Languages(shared.value))
        return made[0].predict(column)

    return F.arrow_udf(predict, PREDICTION_TYPE)(text)


def is_language(prediction: Column) -> Column:
    """Whether a predicted text is in one of the languages, rather than ``und``, noise or in a language that wasn't learned."""
    return (prediction["lang"] != UNDETERMINED) & (prediction["bits"] <= prediction["limit"])
