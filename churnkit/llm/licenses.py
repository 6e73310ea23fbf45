"""Find licence texts and notices in documents.

Each line and each paragraph (lines up to a blank one) of a document is reduced to
lower-case words and compared with licence templates by the Dice coefficient over
pairs of neighbouring words: twice the shared pairs divided by all pairs of both.
A part that is much longer or shorter than a template can't reach the threshold, so
only templates of a fitting size are compared; nearly all parts fit none.

Licences of several paragraphs and notices inside longer lines are found by windows: a
template that has enough of its word pairs in the document is compared with every run of
words of its own length.  Of findings that overlap, the one with the most shared pairs
counts, then the whole line or paragraph, then the most similar.

The scan has no shuffle.  Null and empty texts have no licences.  Of templates that
match the same part, the most similar one counts (the first of equals).  Extra
columns are kept; ``licenses`` is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnkit.llm.license_texts import TEMPLATES
from churnkit.llm.text_arrays import pieces_of

NOTICE = 150  # word pairs; longer templates are found by windows alone
WORD = re.compile(r"\w+")
PARAGRAPH = re.compile(r"\S.*?(?=\n[^\S\n]*\n|\Z)", re.DOTALL)
LINE = re.compile(r"[^\n]*\S[^\n]*")
FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("license", T.StringType()),
            T.StructField("similarity", T.DoubleType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)
ARROW_FOUND = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def word_pairs(text: str) -> Counter:
    own = WORD.findall(text.lower())
    return Counter(zip(own, own[1:], strict=False))


class LicenseScanner:
    """Templates ordered by size, and the sizes that can match each of them."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.templates = [(name, pairs, pairs.total()) for name, pairs in ((n, word_pairs(t)) for n, t in templates)]
        reach = (2 - threshold) / threshold
        self.notices = [template for template in self.templates if template[2] <= NOTICE]
        self.smallest = min((size for _, _, size in self.notices), default=0) / reach
        self.largest = max((size for _, _, size in self.notices), default=0) * reach
        self.least = [(set(own), size / reach - size + len(own)) for _, own, size in self.templates]
        self.known = set().union(*(own for own, _ in self.least))

    def best(self, part: str) -> tuple[str, float, int] | None:
        """The most similar template at or above the threshold, and the pairs it shares."""
        gaps = part.count(" ") + part.count("\n")
        if gaps > 4 * self.largest and len(WORD.findall(part)) - 1 > self.largest:
            return None
        pairs = word_pairs(part)
        size, found = pairs.total(), None
        if not self.smallest <= size <= self.largest:
            return None
        if sum(pairs[pair] for pair in self.known.intersection(pairs)) * (2 - self.threshold) < self.threshold * size - 1e-9:
            return None
        for name, own, count in self.notices:
            if 2 * min(size, count) >= self.threshold * (size + count):
                shared = (pairs & own).total()
                similar = 2 * shared / (size + count)
                if similar >= self.threshold and (found is None or similar > found[1]):
                    found = name, similar, shared
        return found

    def parts(self, text: str) -> Iterator[tuple]:
        """Whole paragraphs and lines that match: shared pairs, 1, similarity, start, end, name."""
        for paragraph in PARAGRAPH.finditer(text):
            found = self.best(paragraph[0])
            if found:
                yield found[2], 1, found[1], *paragraph.span(), found[0]
                continue
            for line in LINE.finditer(text, *paragraph.span()):
                found = self.best(line[0])
                if found:
                    yield found[2], 1, found[1], *line.span(), found[0]

    def windows(self, text: str) -> Iterator[tuple]:
        """Runs of words that match, in the same form with 0 for 1."""
        own = WORD.findall(text.lower())
        common = self.known.intersection(zip(own, own[1:], strict=False))
        fitting = [k for k, (pairs, least) in enumerate(self.least) if len(common) >= least and len(pairs & common) >= least]
        if not fitting:
            return
        words = list(WORD.finditer(text))
        own = [word[0].lower() for word in words]
        pairs = list(zip(own, own[1:], strict=False))
        for name, template, size in (self.templates[k] for k in fitting):
            for first, last in self.peaks(pairs, template, size):
                while pairs[first] not in template:
                    first += 1
                while pairs[last] not in template:
                    last -= 1
                shared = (Counter(pairs[first : last + 1]) & template).total()
                similar = 2 * shared / (last + 1 - first + size)
                if similar >= self.threshold:
                    yield shared, 0, similar, words[first].start(), words[last + 1].end(), name

    def peaks(self, pairs: list[tuple], template: Counter, size: int) -> Iterator[tuple[int, int]]:
        """First and last pair of the windows of ``size`` pairs that share the most with
        the template, of those that overlap only one."""
        inside, shared, best = Counter(), 0, None
        for last, pair in enumerate(pairs):
            if last >= size and pairs[last - size] in template:
                gone = pairs[last - size]
                shared -= inside[gone] <= template[gone]
                inside[gone] -= 1
            if pair in template:
                inside[pair] += 1
                shared += inside[pair] <= template[pair]
                if shared * (2 - self.threshold) >= self.threshold * size - 1e-9:
                    first = max(0, last + 1 - size)
                    if best and first > best[2]:
                        yield best[1:]
                        best = None
                    if best is None or shared > best[0]:
                        best = shared, first, last
        if best:
            yield best[1:]

    def scan(self, text: str | None) -> list[dict]:
        """Licences in a text, in order, each with its character offsets.  Of findings that
        overlap, the one with the most shared pairs wins, less those that only the text or
        only the template has: a whole licence beats the notices in it, and an exact one
        its relatives."""
        kept, found = [], [*self.parts(text or ""), *self.windows(text or "")]
        for _, _, similar, start, end, name in sorted(found, key=lambda x: (x[0] * (3 - 2 / x[2]), *x[1:3]), reverse=True):
            at = bisect_left(kept, (start,))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
                kept.insert(at, (start, end, name, similar))
        return [{"license": name, "similarity": similar, "start": start, "end": end} for start, end, name, similar in kept]


def find_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.8, text: str = "text"
) -> DataFrame:
    """``docs`` with ``licenses``: name, similarity and character offsets of every
    licence text or notice."""
    docs = docs.drop("licenses")
    names, schema = [*docs.columns, "licenses"], T.StructType([*docs.schema.fields, T.StructField("licenses", FOUND)])

    def scan(batches):
        scanner = LicenseScanner(templates, threshold)
        for batch in batches:
            for part in pieces_of(batch, text):
                found = [scanner.scan(t) for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, ARROW_FOUND)], names=names)

    return docs.mapInArrow(scan, schema)
