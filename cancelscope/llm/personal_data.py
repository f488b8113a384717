"""Personal data in texts: patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
All other numbers and address-like words are mentions that may be personal data
in an unusual form.  A conditional random field labels the mentions of a
document together: neighbours share potentials, and all mentions with the same
digits or address are tied to one shared node.  Loopy belief propagation carries
a label over that node to every repeat, so that a number found once is found
wherever it stands.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of a mention that is no personal data
FIT_DOCUMENTS = 5000
SETTLED = 1e-3  # Messages that change by less have settled.
# Log potentials by form, and the one for repeats to share a label before any is learned.
UNUSUAL, IMPOSSIBLE, SAME_LABEL = -4.0, -50.0, 6.0
# What repeats of a number or address that a pattern found have on top: more than any form but an impossible one.
KNOWN_NUMBER = 25.0

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]+|(?<![0-9+(])[+(]*+[0-9](?:[ ().-]{0,2}[0-9]){6,}")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, in order of start and kind."""
    found: list[Span] = []
    end = 0
    for match in _HOST.finditer(text):
        at = match.start()
        # The local part reaches back to the last character that can't be in one.
        low = max(end, text.rfind("@", end, at) + 1)
        start, back = at, at
        while back > low:
            step = max(low, back - 64)
            stops = [m.end() for m in _NOT_LOCAL.finditer(text, step, back)]
            start = step + (stops[-1] - step) if stops else step
            back = low if stops else step
        if start < at:
            end = match.end()
            found.append((start, 0, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


class Mentions(NamedTuple):
    spans: list[Span]
    labels: np.ndarray  # of the patterns; NONE for open mentions
    features: np.ndarray
    forms: np.ndarray
    shared: np.ndarray  # number of the node that mentions with the same digits or address share; -1 without a repeat


def _features(text: str) -> list[float]:
    digits = _digits(text)
    n = len(digits)
    has = [float(c in text) for c in "@+(-. "]
    return [1.0, *has, float(n < 9), float(9 <= n <= 11), float(12 <= n <= 15), float(16 <= n <= 19), float(n > 19), float(12 <= n <= 19 and _luhn(digits))]


def _form(text: str) -> list[float]:
    """Log potential of each label by form alone: 0 for a kind's own form, less for a similar one."""
    n, address = len(_digits(text)), "@" in text
    phone = 0.0 if text.startswith("+") and 9 <= n <= 15 else UNUSUAL if 7 <= n <= 15 else IMPOSSIBLE
    card = 0.0 if 12 <= n <= 19 and _luhn(_digits(text)) else IMPOSSIBLE
    return [UNUSUAL if address else IMPOSSIBLE, IMPOSSIBLE, IMPOSSIBLE if address else card, IMPOSSIBLE if address else phone, 0.0]


def _words_of(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """A long run of numbers cut between words, so that no part has more digits than a phone number or card."""
    parts, digits = [(start, start)], 0
    for word in re.finditer(r"[^ ]+", text[start:end]):
        n = len(_digits(word[0]))
        most = 15 if text[parts[-1][0]] == "+" else 19
        if digits and digits + n > most:
            parts.append((start + word.start(), 0))
            digits = 0
        parts[-1] = (parts[-1][0], start + word.end())
        digits += n
    return parts


def _key(text: str) -> str:
    """What similar mentions have in common: an address, or the last nine digits."""
    return text.lower().strip(".,;:()<>") if "@" in text else _digits(text)[-9:]


def _shared_nodes(parts: list[str]) -> np.ndarray:
    keys = [_key(p) for p in parts]
    times = Counter(keys)
    nodes = {key: n for n, key in enumerate(k for k, count in times.items() if count > 1)}
    return np.array([nodes.get(key, -1) for key in keys], np.int64)


def mentions(text: str, base: list[Span]) -> Mentions | None:
    """All mentions of a text with the patterns' labels; None if no mention is open."""
    taken, spans, last = [(start, end) for start, _, end in base], list(base), 0
    reach = np.maximum.accumulate([end for _, end in taken]).tolist() if taken else []
    opened = False
    for match in _MENTION.finditer(text):
        for start, end in _words_of(text, *match.span()):
            while last < len(taken) and reach[last] <= start:
                last += 1
            if last == len(taken) or taken[last][0] >= end:
                spans.append((start, NONE, end))
                opened = True
    if not opened:
        return None
    spans.sort()
    parts = [text[a:b] for a, _, b in spans]
    return Mentions(spans, np.array([k for _, k, _ in spans]), np.array([_features(p) for p in parts]), np.array([_form(p) for p in parts]), _shared_nodes(parts))


class Field(NamedTuple):
    """Log potentials: features by label, labels of neighbours, labels of a mention and its shared node."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _found_labels(m: Mentions) -> np.ndarray:
    """For each shared node, which labels the patterns gave to its mentions."""
    found = np.zeros((m.shared.max(initial=-1) + 1, NONE + 1), bool)
    known = (m.shared >= 0) & (m.labels != NONE)
    found[m.shared[known], m.labels[known]] = True
    return found


def most_likely_labels(m: Mentions, field: Field) -> np.ndarray:
    """Labels by loopy belief propagation; mentions that a pattern found keep its label.

    A shared node with such a mention can only have the labels found, and its
    repeats follow it unless their form is impossible for that label.
    """
    count, found = len(m.spans), _found_labels(m)
    potential = np.concatenate([m.features @ field.unary + m.forms, np.where(found | ~found.any(axis=1, keepdims=True), 0.0, -np.inf)])
    fixed = m.labels != NONE
    potential[:count][fixed] = -50.0
    potential[np.flatnonzero(fixed), m.labels[fixed]] = 0.0
    order, tied = np.arange(count - 1), np.flatnonzero(m.shared >= 0)
    ends = np.concatenate([np.stack([order, order + 1], axis=1), np.stack([tied, count + m.shared[tied]], axis=1)])
    pair = np.concatenate([np.repeat(field.chain[None], len(order), 0), field.skip + found.any(axis=1)[m.shared[tied], None, None] * KNOWN_NUMBER * np.eye(NONE + 1)])
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    reverse = np.roll(np.arange(len(source)), len(ends))
    messages = np.zeros((len(source), NONE + 1))
    change, step, passed = math.inf, 0.5, 0
    while len(ends) and change * step > SETTLED:
        belief = potential.copy()
        np.add.at(belief, target, messages)
        out = np.logaddexp.reduce((belief[source] - messages[reverse])[:, :, None] + pair, axis=1)
        out -= out.max(axis=1, keepdims=True)
        change = np.abs(out - messages).max()
        messages += step * (out - messages)
        passed += 1
        if passed > len(potential):  # Each label has crossed the text; what still swings is damped until it rests.
            step *= 0.9
    belief = potential.copy()
    np.add.at(belief, target, messages)
    return np.where(fixed, m.labels, belief[:count].argmax(axis=1))


def _training_rows(texts: pd.Series) -> list[list[float]]:
    """Per mention: its label, features, and how many neighbours have each label, and that of its shared node.

    A mention that repeats one found by a pattern counts as personal data of
    that kind, whatever its own form.
    """
    rows = []
    for text in texts:
        if not text:
            continue
        base = pattern_spans(text)
        m = mentions(text, base)
        if m is None:
            if not base:
                continue
            parts = [text[a:b] for a, _, b in base]
            m = Mentions(base, np.array([k for _, k, _ in base]), np.array([_features(p) for p in parts]), np.zeros((len(base), NONE + 1)), _shared_nodes(parts))
        labels, tied = m.labels.copy(), np.flatnonzero(m.shared >= 0)
        found = _found_labels(m)
        node_labels = np.where(found.any(axis=1), found.argmax(axis=1), NONE)
        labels[tied] = np.where(labels[tied] == NONE, node_labels[m.shared[tied]], labels[tied])
        around = np.zeros((2, len(labels), NONE + 1))
        np.add.at(around[0], (np.arange(len(labels) - 1), labels[1:]), 1)
        np.add.at(around[0], (np.arange(1, len(labels)), labels[:-1]), 1)
        around[1, tied, node_labels[m.shared[tied]]] = 1
        rows += np.column_stack([labels, m.features, *around]).tolist()
    return rows


def fit_field(docs: DataFrame, most: int = FIT_DOCUMENTS, steps: int = 300, penalty: float = 1e-3) -> Field:
    """Fit by pseudo-likelihood on about ``most`` documents, with the patterns' spans as labels."""
    share = min(1.0, most / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)

    def rows(batches):
        for batch in batches:
            yield pd.DataFrame({"row": pd.Series(_training_rows(batch["text"]), dtype=object)})

    table = docs.where(chosen).select("text").mapInPandas(rows, "row array<double>").toPandas()
    labels, width = NONE + 1, len(_features(""))
    prior = np.zeros((width + 2 * labels, labels))
    prior[width + labels :] = SAME_LABEL * np.eye(labels)
    weights = prior.copy()
    if len(table):
        data = np.array(table["row"].tolist())
        truth, x = np.eye(labels)[data[:, 0].astype(int)], data[:, 1:]
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):  # Adam
            logits = x @ weights
            chance = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            slope = x.T @ (chance - truth) / len(x) + penalty * (weights - prior)
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    chain, skip = weights[width : width + labels], weights[width + labels :]
    return Field(weights[:width], (chain + chain.T) / 2, (skip + skip.T) / 2)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_spans(text: str | None, field: Field) -> tuple[list[Span], list[Span]]:
    """The patterns' spans and all spans of a text."""
    base = pattern_spans(text) if text else []
    m = mentions(text, base) if text else None
    if m is None:
        return base, base
    labels = most_likely_labels(m, field)
    return base, sorted((start, int(k), end) for (start, _, end), k in zip(m.spans, labels) if k != NONE)


def with_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Adds ``found``: counts per kind and the digest of the patterns' spans, and ``spans``, all spans as text.

    Spans are written ``kind:start:end`` in characters.  Null and empty texts
    have none.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_spans(text, field)
            kinds = [kind for _, kind, _ in base]
            rows.append((*[kinds.count(k) for k in range(len(KINDS))], hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.withColumn("found", find(F.col("text")))


def mask_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, like ``<email>``; all columns stay."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            parts, at = [], 0
            for start, kind, end in find_spans(text, field)[1]:
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(one)

    return docs.withColumn("text", mask(F.col("text")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_personal_data(docs, fit_field(docs)).select("doc_id", "found.*")
