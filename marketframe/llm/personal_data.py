"""Find and mask personal data: exact patterns, and a trained tagger for forms that patterns miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.personal_patterns import KINDS, Span, pattern_spans, plausible
from marketframe.llm.tagger import SpanTagger, char_ids
from marketframe.llm.work import bounded, settle

WINDOW = 64
STRIDE = 32
MARGIN = 24
TRAINING_DOCUMENTS = 1_500
TRAINING_WINDOWS = 20_000
TRAINING_STEPS = 800
SPELLINGS = 4
_HINT = re.compile(r"[0-9@]")
_WORD_REST = re.compile(r"\S*")
_NAME = re.compile(r"[A-Za-z0-9._%+-]*")
_HOST_REST = re.compile(r"[A-Za-z0-9-]*(\.[A-Za-z0-9-]+)*")


def _respelled(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same datum as people also write it, in a form that the patterns do not cover."""
    if kind == "email":
        return text.replace("@", str(rng.choice([" @ ", "@ ", " @"])))
    if kind == "phone":
        return text.split(" ", 1)[-1] if rng.random() < 0.5 else text.replace("+", "00", 1)
    if kind == "card":
        mark = str(rng.choice([".", "/", "  "]))
        return mark.join(text[k : k + 4] for k in range(0, len(text), 4))
    return text


def _partly_respelled(text: str, rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """The text with about half of its pattern spans respelled, and the tag of every character.

    Tag 0 is other text; each kind has one tag for its first character and one for the rest.
    """
    parts, marks, at = [], [], 0
    for kind, start, end in sorted(pattern_spans(text), key=lambda s: (s[1], -s[2])):
        if start < at:
            continue
        datum = text[start:end] if rng.random() < 0.5 else _respelled(kind, text[start:end], rng)
        tags = np.full(len(datum), 2 + 2 * KINDS.index(kind), np.uint8)
        tags[0] -= 1
        parts += [text[at:start], datum]
        marks += [np.zeros(start - at, np.uint8), tags]
        at = end
    return "".join([*parts, text[at:]]), np.concatenate([*marks, np.zeros(len(text) - at, np.uint8)])


def training_windows(text: str, most: int, seed: int = 11) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Random numbers, characters and tags of windows around the digit groups and at-signs of a whole text, spelled in a few ways.

    For each spelling these are the ``most`` windows with personal data that drew the lowest numbers, and as many without.
    """
    rng = np.random.default_rng(seed)
    for _ in range(SPELLINGS):
        spelled, marks = _partly_respelled(text, rng)
        hints, last = [], -WINDOW
        for hint in _HINT.finditer(spelled):
            if hint.start() - last >= WINDOW // 2:
                last = hint.start()
                hints.append(last)
        starts = np.maximum(0, np.array(hints, np.int64) - rng.integers(4, WINDOW - 16, len(hints)))
        chars, marks = (np.pad(x, (0, WINDOW)) for x in (char_ids(spelled).astype(np.uint8), marks))
        marked = np.append(0, np.cumsum(marks > 0))
        tagged, drawn = marked[starts + WINDOW] > marked[starts], rng.random(len(hints))
        order = np.argsort(drawn)
        kept = np.concatenate([order[tagged[order]][:most], order[~tagged[order]][:most]])
        places = starts[kept, None] + np.arange(WINDOW)
        yield drawn[kept], chars[places], marks[places]


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and at-signs, one of which every kind of personal data here contains; no word is cut."""
    regions: list[tuple[int, int]] = []
    for hint in _HINT.finditer(text):
        start, end = max(0, hint.start() - MARGIN), min(len(text), hint.end() + MARGIN)
        done = regions[-1][1] if regions else 0
        if end <= done:
            continue
        while start > done and not text[start].isspace() and not text[start - 1].isspace():
            start -= 1
        if not text[end - 1].isspace():
            end = _WORD_REST.match(text, end).end()
        if regions and start <= regions[-1][1]:
            regions[-1] = (regions[-1][0], end)
        else:
            regions.append((start, end))
    return regions


def tagged_spans(tagger: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Overlapping windows are scored together, their scores are averaged where they overlap, with more weight
    far from a window's edge, and one best tag sequence is decoded over each whole region.
    """
    found: list[list[Span]] = [[] for _ in texts]
    regions = [(k, start, end) for k, text in enumerate(texts) for start, end in _regions(text)]
    if not regions:
        return found
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
    for first in range(0, len(regions), 2000):
        part = regions[first : first + 2000]
        windows, owners = [], []
        for number, (k, start, end) in enumerate(part):
            ids = char_ids(texts[k][start:end])
            for at in range(0, max(1, len(ids) - STRIDE), STRIDE):
                windows.append(np.pad(ids[at : at + WINDOW], (0, max(0, WINDOW - len(ids[at : at + WINDOW])))))
                owners.append((number, at))
        sums = [np.zeros((end - start, tagger.tags)) for _, start, end in part]
        weights = [np.zeros((end - start, 1)) for _, start, end in part]
        for some in range(0, len(windows), 512):
            scores = tagger.emissions(np.array(windows[some : some + 512]).T)
            for column, (number, at) in enumerate(owners[some : some + 512]):
                size = min(WINDOW, len(sums[number]) - at)
                sums[number][at : at + size] += scores[:size, column] * weight[:size]
                weights[number][at : at + size] += weight[:size]
        for (k, start, _), total, parts in zip(part, sums, weights):
            tags = tagger.best_tags(total / parts)
            for at in np.flatnonzero((tags % 2 == 1)):
                end = at + 1
                while end < len(tags) and tags[end] == tags[at] + 1:
                    end += 1
                found[k].append((KINDS[tags[at] // 2], start + int(at), start + end))
    return found


def _whole_address(text: str, span: Span) -> Span:
    """An e-mail span with all of the name and the host that it begins and ends in; other spans as they are."""
    kind, start, end = span
    if kind != "email" or "@" not in text[start:end]:
        return span
    while start > 0 and _NAME.fullmatch(text[start - 1 : start + 1]):
        start -= 1
    return kind, start, _HOST_REST.match(text, end).end() if text[end - 1] not in "@ " else end


def personal_spans(tagger: SpanTagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """The pattern spans of each text, and all its spans: the tagger adds plausible ones that touch no pattern span."""
    results = []
    tagged = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
    for text, more in zip(texts, tagged):
        base = pattern_spans(text)
        added = [
            (kind, start, end) for kind, start, end in dict.fromkeys(_whole_address(text, span) for span in more)
            if end - start >= 7 and plausible(kind, text[start:end]) and (kind != "email" or "@" in text[start:end] and "." in text[start:end])
            and all(end <= s or start >= e for _, s, e in base)
        ]
        results.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return results


def _cut_windows(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.float64(), pa.bool_(), pa.binary(), pa.binary())
        for batch in batches:
            for text, dealt in zip(batch["text"].to_pylist(), batch["dealt"].to_pylist()):
                for drawn, chars, tags in training_windows(text, most, dealt % (1 << 32)):
                    columns = drawn, tags.any(axis=1), [row.tobytes() for row in chars], [row.tobytes() for row in tags]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["drawn", "tagged", "chars", "tags"])

    return run


def train_tagger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = TRAINING_DOCUMENTS, windows: int = TRAINING_WINDOWS, steps: int = TRAINING_STEPS
) -> SpanTagger | None:
    """A tagger fitted on windows of documents with digits or at-signs; None if no pattern span is among them.

    Up to ``documents`` documents are chosen by a hash, more only if they are repeated rows.  Windows are cut from
    their whole texts, and at most ``windows`` of them, drawn at random, half with personal data, reach Spark's driver.
    """
    dealt = F.xxhash64(id_col, text_col).alias("dealt")
    hinted = docs.where(F.col(text_col).rlike("[0-9@]")).select(dealt, F.col(text_col).alias("text"))
    # Only hashes are ranked; the texts of the chosen documents follow in a second pass.
    last = hinted.select("dealt").orderBy("dealt").limit(documents).agg(F.max("dealt")).first()[0]
    if last is None:
        return None
    cut = hinted.where(F.col("dealt") <= last).mapInArrow(_cut_windows(windows // 2), "drawn double, tagged boolean, chars binary, tags binary")
    cut = settle(cut, "train_tagger", "windows")
    chosen = [row for tagged in (True, False) for row in cut.where(F.col("tagged") == tagged).orderBy("drawn", "chars", "tags").limit(windows // 2).collect()]
    if not any(row.tagged for row in chosen):
        return None
    chars, tags = (np.frombuffer(b"".join(row[c] for row in chosen), np.uint8).reshape(-1, WINDOW).T.astype(np.int64) for c in ("chars", "tags"))
    tagger = SpanTagger(1 + 2 * len(KINDS))
    tagger.fit(chars, tags, steps)
    return tagger


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _masked(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base_spans, spans, masked)`` of every document.

    Spans are ``kind:start:end`` in code points, end exclusive, by kind (email, ip, card, phone) and start, joined by commas.
    ``base_spans`` come from exact patterns; ``spans`` adds what the tagger finds.  In ``masked`` every span is
    replaced by its kind in brackets.  Null and empty texts have no spans and an empty masked text; repeated rows come back
    repeated; an empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            spans = personal_spans(tagger, texts)
            columns = [[_joined(base) for base, _ in spans], [_joined(every) for _, every in spans], [_masked(t, every) for t, (_, every) in zip(texts, spans)]]
            yield pa.RecordBatch.from_arrays([batch[id_col], *[pa.array(c, pa.string()) for c in columns]], names=[id_col, "base_spans", "spans", "masked"])

    id_type = docs.select(id_col).dtypes[0][1]
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(run, f"{id_col} {id_type}, base_spans string, spans string, masked string")


def mask_personal_data(docs: DataFrame, tagger: SpanTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind in brackets; all else stays as it is, null texts too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            texts = batch[text_col].to_pylist()
            masked = [None if t is None else _masked(t, every) for t, (_, every) in zip(texts, personal_spans(tagger, [t or "" for t in texts]))]
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(masked, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def redaction_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, edits)`` of the documents that hold pattern spans, with the edits that replace each span by its kind in brackets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))
        for batch in batches:
            edits = [[{"start": s, "end": e, "text": f"[{k.upper()}]"} for k, s, e in pattern_spans(t or "")] for t in batch["text"].to_pylist()]
            hit = pa.array([k for k, found in enumerate(edits) if found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[id_col].take(hit), batch["text"].take(hit), pa.array(edits, kind).take(hit)], names=[id_col, "text", "edits"])

    id_type = docs.select(id_col).dtypes[0][1]
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(run, f"{id_col} {id_type}, text string, edits array<struct<start:bigint,end:bigint,text:string>>")
