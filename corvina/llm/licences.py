"""Licence labels of documents from notices and licence expressions.

One Aho-Corasick automaton finds all notice phrases, and the tag that announces
a licence expression, in a single pass over a text's words.  Expressions after
the tag are parsed with their operators' precedence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corvina.sources.tables import read_table

#: Phrases that are always reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices.  Where one phrase lies within another, the longer one counts.
NOTICES = {
    "affero general public license": "agpl", "lesser general public license": "lgpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc",
    "boost software license": "bsl", "released into the public domain": "public-domain",
    "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0",
    "creative commons attribution": "cc-by", "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"(?i)spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)")
TOKENS = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
#: How freely a text under the licence can be reused, from 0 to 1; other licences get UNKNOWN.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "cc-by-nc-sa": 0.1, "cc-by-nc-nd": 0.0, "proprietary": 0.0,
}
UNKNOWN = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: A-Z in lower case, other ASCII that is no letter or digit as spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def automaton() -> ahocorasick.Automaton:
    """All phrases between spaces; bytes stand as characters of the same number."""
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def licence_family(name: str) -> str:
    """The label of a licence identifier: its name without version and variant."""
    return re.sub(r"-(v?\d[\w.]*|only|or-later|clause)(?=-|$)", "", name.lower().removesuffix("+")) or name.lower()


def parse_expression(text: str) -> tuple[set[str], float]:
    """Labels of a licence expression and how free it leaves its reader.

    ``or`` gives the freer side, ``and`` the stricter, and an exception after
    ``with`` lifts a licence half-way to full freedom.  Reading ends where
    the text stops being an expression; what is complete by then counts.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def reduce() -> None:
        (right, b), (left, a) = values.pop(), values.pop()
        operator = waiting.pop()
        if operator == "with":
            values.append((left, (1 + a) / 2))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    operand_next = True
    for token in TOKENS.findall(text):
        word = token.lower()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word != ")" and word not in PRECEDENCE:
            label = licence_family(token)
            values.append(({label}, FREEDOM.get(label, UNKNOWN)))
            operand_next = False
        elif not operand_next and word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                reduce()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                reduce()
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            reduce()
    return values[-1] if values else (set(), 1.0)


def scan(text: str | None, phrases: ahocorasick.Automaton) -> tuple:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, score)`` of a whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in phrases.iter(line)]
    if not hits:
        return len(words), 0, None, None, "", "", 0.0
    base = sorted(start for start, phrase in hits if phrase in BASE_PHRASES)
    base_labels = {BASE_PHRASES[phrase] for _, phrase in hits if phrase in BASE_PHRASES}
    reach, longest = -1, set()
    for start, phrase in sorted(hits, key=lambda hit: (hit[0], -len(hit[1]))):
        if start + len(phrase) > reach:
            reach = start + len(phrase)
            longest.add(phrase)
    labels = {(BASE_PHRASES | NOTICES)[phrase] for phrase in longest - {TAG}}
    scores = [FREEDOM[label] for label in labels]
    if TAG in longest:
        for names, freedom in map(parse_expression, EXPRESSION.findall(text)):
            if names:
                labels |= names
                scores.append(freedom)
    first, last = (line.count(" ", 0, base[i]) if base else None for i in (0, -1))
    return (len(words), len(base), first, last, ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | labels)), min(scores, default=0.0))


def licence_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in every document's whole text.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are where the first and the last of them start (words from
    0, null without one).  ``labels`` adds other notices and the licences of
    tagged expressions to ``base_labels``; both are distinct, sorted and
    comma-joined.  ``score`` says how freely the text can be reused under all
    its licences together, and is 0 if it names none.  Null texts count as
    empty; repeated rows each get their row.
    """
    columns = ("n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        for batch in batches:
            rows = [scan(text.as_py(), phrases) for text in batch.column(1)]
            cells = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *cells], ["doc_id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, {columns}")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return licence_labels(read_table(spark, data_dir, "documents"))
