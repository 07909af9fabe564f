"""Finding credentials in texts, by their format and by how badly they tokenize.

Three formats are matched as such: values assigned to a telling name, cloud
access keys, and long hexadecimal strings. Other secrets are found by token
efficiency: a byte-pair vocabulary writes language in few tokens, but a random
string takes nearly one token for each character or two. Strings known to look
random without being secret (digests, UUIDs, numbers) are set aside first. Names
and paths joined to a secret would hide it in their mean, so a string that is not
random as a whole is also judged in parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.llm.vocabularies import byte_bpe, read_vocabulary

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: One of these is in every lower-cased text that ASSIGN matches in.
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: What a random secret may be written in, and the shortest one to consider.
SHORTEST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: Digests by their usual lengths, UUIDs, integrity values and plain numbers.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|sha(?:1|256|384|512)[-=][A-Za-z0-9+/=]+"
    r"|[0-9_=+/-]+)"
)
#: The same where they are joined to other parts of a string.
KNOWN_PART = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    r"(?:sha(?:1|256|384|512)[-=])?"
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|sha(?:1[-=][A-Za-z0-9+/]{27}|256[-=][A-Za-z0-9+/]{43}|384[-=][A-Za-z0-9+/]{64}|512[-=][A-Za-z0-9+/]{86})={0,2}"
    r"|[0-9]{8,}"
    r")(?![A-Za-z0-9])"
)
#: What lies between joiners. A secret may be joined to names by them, and may hold some itself.
PART = re.compile(r"[A-Za-z0-9]+")
JOINERS = "+/_=-"
#: Values and path segments, which are judged as they are, with the joiners in them.
FIELDS = (re.compile(r"[^=]+"), re.compile(r"[^/]+"))
#: Random strings have a joiner in about 32 characters, lists of short names one in two or three.
MIN_CHARS_PER_PART = 5
#: Random letters and digits have about 1.3 characters a token, words 1.8 and more.
MAX_CHARS_PER_TOKEN = 1.7

SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start and then by kind."""
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    candidates = [m.span() for m in CANDIDATE.finditer(text)]
    if candidates:
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        formats = _merged((start, end) for _, start, end in spans)
        starts, ends = [start for start, _ in formats], [end for _, end in formats]
        for start, end in candidates:
            taken = formats[bisect_right(ends, start) : bisect_left(starts, end)]
            spans += [("random", *span) for span in _random_spans(text, start, end, taken, encoding)]
    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return spans


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The disjoint spans that cover what ``spans`` cover, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _random_spans(
    text: str, start: int, end: int, taken: list[tuple[int, int]], encoding: tiktoken.Encoding
) -> list[tuple[int, int]]:
    """The random strings in the candidate ``text[start:end]``, outside the spans ``taken`` by formats."""
    string = text[start:end]
    if not taken:
        if KNOWN.fullmatch(string):
            if not KNOWN_PART.match(string):
                return []
        elif end - start <= MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(string)):
            return [(start, end)]
        if PART.fullmatch(string):
            return []
    aside = _merged([*taken, *(m.span() for m in KNOWN_PART.finditer(text, start, end))])
    found, at = [], start
    for other_start, other_end in [*aside, (end, end)]:
        # One joiner on each side belongs to what was set aside.
        first = at + (start < at < end and text[at] in JOINERS)
        last = other_start - (first < other_start < end and text[other_start - 1] in JOINERS)
        if last - first >= SHORTEST:
            found += _random_parts(text, first, last, encoding)
        at = other_end
    return found


def _random_parts(text: str, start: int, end: int, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Disjoint spans of ``text[start:end]`` that tokenize like random strings.

    Judged are the whole, all that lies between ``=`` or between ``/``, and each
    series of parts that are random together. Joiners count neither as characters
    nor as tokens, or many short words in a row would look random.
    """
    parts = [m.span() for m in PART.finditer(text, start, end)]
    excess = [MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(text[a:b])) - (b - a) for a, b in parts]
    spans = [(start, end), *(m.span() for field in FIELDS for m in field.finditer(text, start, end))]
    n = 0
    while n < len(parts):  # from each part on, to where the excess is largest before it is used up
        total = most = excess[n]
        last = at = n
        while total >= 0 and at + 1 < len(parts):
            at += 1
            total += excess[at]
            if total >= most:
                most, last = total, at
        spans.append((parts[n][0], parts[last][1]))
        n = last + 1

    starts, totals = [a for a, _ in parts], [0, *accumulate(excess)]

    def is_random(a: int, b: int) -> bool:
        first, last = bisect_left(starts, a), bisect_left(starts, b)
        return (
            b - a >= max(SHORTEST, MIN_CHARS_PER_PART * (last - first))
            and totals[last] >= totals[first]
            and not KNOWN.fullmatch(text, a, b)
        )

    return _merged(span for span in spans if is_random(*span))


def redacted(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(
    docs: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, spans)``: the secrets in every whole text, as code point offsets with the end exclusive.

    Kinds are those of ``KINDS``. ``random`` spans never overlap the others. A
    null or empty text has no spans. Each row is scanned by itself, repeated
    rows and null ids included; other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(vocabulary)
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end"), span, strict=True)) for span in secret_spans(text.as_py() or "", encoding)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW_SPANS)], names=["doc_id", "spans"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def redact_secrets(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    length_column: str = "n_chars",
    mask: str = "[secret]",
) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``.

    All rows and columns stay; ``length_column``, where there is one, is set to
    the new length of a text that changed. Null texts stay null.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(vocabulary)
        for batch in batches:
            columns = {name: batch.column(n) for n, name in enumerate(batch.schema.names)}
            texts, changed = columns[text_column].to_pylist(), {}
            for row, text in enumerate(texts):
                if text and (spans := secret_spans(text, encoding)):
                    texts[row] = changed[row] = redacted(text, spans, mask)
            if changed:
                columns[text_column] = pa.array(texts, columns[text_column].type)
                if length_column in columns:
                    lengths = columns[length_column].to_pylist()
                    for row, text in changed.items():
                        lengths[row] = len(text)
                    columns[length_column] = pa.array(lengths, columns[length_column].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(redact, docs.schema)
