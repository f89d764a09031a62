"""Chat records of many layouts to one training format.

Sources keep conversations in different layouts: a list of messages, a prompt
with its completion, an instruction with its output. The field paths that a
record has (``messages[].role``) are hashed to a fingerprint, and the fingerprint
selects a declared mapping to turns. A new source needs a line in ``LAYOUTS``.

Each turn is marked by its role and an end. Strings that a trainer or tokenizer takes for control tokens are
escaped inside texts, and reading undoes that. A conversation is a run of rows, a
turn each, so one of any length passes through a task turn by turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import map_arrow, new_folder

# Each layout's turns: the role (a path, or a word after =) and the path of the text. All paths of a layout are required.
LAYOUTS = {
    "messages": [("messages[].role", "messages[].content")],
    "exchanges": [("conversations[].from", "conversations[].value")],
    "completion": [("=user", "prompt"), ("=assistant", "completion")],
    "instruction": [("=user", "instruction"), ("=assistant", "output")],
    "guided instruction": [("=system", "system"), ("=user", "instruction"), ("=assistant", "output")],
    "instruction with input": [("=user", "instruction"), ("=user", "input"), ("=assistant", "output")],
    "single turn": [("role", "text")],
}
# Other names of roles, by layout.
ROLE_NAMES = {"exchanges": {"human": "user", "gpt": "assistant"}}

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates and tokenizers.
CONTROLS = (START, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ANY = "|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in CONTROLS)
_CONTROL, _ESCAPED = re.compile(_ANY), re.compile(_ANY.replace("(\\\\*)", "(\\\\+)"))


def escape(text: str) -> str:
    """Puts a backslash after the first character of control strings, and one more where some stand already."""
    return _CONTROL.sub(lambda found: found[0] + "\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][1:], text) if "\\" in text else text


def field_paths(value: Any, path: str = "") -> set[str]:
    """The paths of all fields that hold no further fields."""
    if isinstance(value, dict):
        return {p for name, part in value.items() for p in field_paths(part, f"{path}.{name}" if path else name)}
    if isinstance(value, list):
        return {p for part in value for p in field_paths(part, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "replace"), digest_size=8).hexdigest()


def _named_paths(parts: list[tuple[str, str]]) -> set[str]:
    return {path for part in parts for path in part if not path.startswith("=")}


_KNOWN_PATHS = set().union(*map(_named_paths, LAYOUTS.values()))
_LAYOUT_OF = {fingerprint(_named_paths(parts)): name for name, parts in LAYOUTS.items()}


def _values(record: dict, path: str) -> list:
    """What stands under ``path``: a value per list item, or a single one."""
    head, _, field = path.partition("[].")
    if field:
        return [item.get(field) if isinstance(item, dict) else None for item in record[head]]
    return [record[head]]


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def read_record(record: str | None) -> tuple[str | None, set[str], list[tuple[str, str]]]:
    """A JSON record's layout, its paths among those that layouts name, and its turns; no layout, no turns."""
    try:
        value = json.loads(record or "null")
    except (ValueError, RecursionError):
        return None, set(), []
    paths = field_paths(value) & _KNOWN_PATHS if isinstance(value, dict) else set()
    layout = _LAYOUT_OF.get(fingerprint(paths))
    names, turns = ROLE_NAMES.get(layout, {}), []
    for role, text in LAYOUTS.get(layout, []):
        texts = _values(value, text)
        roles = [role[1:]] * len(texts) if role.startswith("=") else _values(value, role)
        turns += [(names.get(own := _text(r), own), _text(t)) for r, t in zip(roles, texts)]
    return layout, paths, turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked turn, and where its text begins and how long it is there."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    return head + body + END + "\n", len(head), len(body)


def read_turn(marked: str) -> tuple[str, str]:
    """The role and text that ``format_turn`` marked."""
    role, body = marked[len(START):marked.rindex(END)].split("\n", 1)
    role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))
    return role, unescape(body)


_SEGMENTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("source", pa.int64()), ("place", pa.int64()),
                       ("text", pa.string()), ("loss_start", pa.int64()), ("loss_length", pa.int64())])


def _formatted(batches: Iterator[pa.RecordBatch], learned: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        conv, part, source = (column.to_pylist() for column in batch.columns[:3])
        for row, record in enumerate(batch.column(3)):
            segments = []
            for place, (role, text) in enumerate(read_record(record.as_py())[2]):
                marked, start, length = format_turn(role, text)
                loss = (start, length) if role == learned else (None, None)
                segments.append((conv[row], part[row], source[row], place, marked, *loss))
            if segments:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*segments), _SEGMENTS)], schema=_SEGMENTS)


def format_chats(records: DataFrame, learned: str = "assistant") -> DataFrame:
    """Training text from JSON ``record`` rows, a row per turn.

    ``part`` orders a conversation's records. Returns ``conv_id``, ``part``, ``source``
    (a hash of the record), ``place``, ``text`` and, for turns of the role ``learned``,
    the span that the loss counts: ``loss_start`` and ``loss_length`` in code points
    of ``text``. A conversation is its texts in the order of these columns.

    Missing and null texts and roles are empty, and values that aren't text are
    taken as JSON. Records that are null, broken or of an undeclared layout give no turns;
    ``layout_report`` counts them. Repeated records stay, each turn beside its copy. Rows without a
    ``conv_id`` form one conversation. Empty tables give no rows. Other columns are ignored.
    """
    rows = records.select(F.col("conv_id").cast("bigint"), F.col("part").cast("bigint"), F.xxhash64("record"), "record")
    return map_arrow(rows, partial(_formatted, learned=learned), "conv_id bigint, part bigint, source bigint, place bigint, "
                     "text string, loss_start bigint, loss_length bigint")


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [read_record(record.as_py())[:2] for record in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([fingerprint(paths) for _, paths in found], pa.string()), pa.array([name for name, _ in found], pa.string()),
             pa.array([", ".join(sorted(paths)) for _, paths in found], pa.string())], names=["fingerprint", "layout", "paths"])


def layout_report(records: DataFrame) -> DataFrame:
    """How many records have each fingerprint, with its declared layout (null if none) and paths."""
    found = map_arrow(records.select("record"), _layouts, "fingerprint string, layout string, paths string")
    return found.groupBy("fingerprint", "layout", "paths").agg(F.count("*").alias("records"))


_REPORT = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation from turns in order; only digests and counts are kept between turns."""
    current, begun = None, False
    turns, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

    def row() -> tuple:
        return current, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _REPORT)], schema=_REPORT)

    for batch in batches:
        done = []
        ids, starts, lengths = (batch.column(name).to_pylist() for name in ("conv_id", "loss_start", "loss_length"))
        for own, start, length, marked in zip(ids, starts, lengths, batch.column("text")):
            if begun and own != current:
                done.append(row())
                turns, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            current, begun, marked = own, True, marked.as_py()
            turns.update("{}\n{}\n".format(*read_turn(marked)).encode())
            counts[0] += 1
            counts[2] += len(marked)
            if start is not None:
                text = unescape(marked[start:start + length])
                learned.update(text.encode())
                counts[1] += len(text)
        if done:
            yield table(done)
    if begun:
        yield table([row()])


def read_chats(segments: DataFrame) -> DataFrame:
    """What formatted conversations hold: turns, text under the loss mask, and lengths in code points."""
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "part", "source", "place")
    return map_arrow(ordered.select("conv_id", "text", "loss_start", "loss_length"), _digests,
                     "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def convert_chats(records: DataFrame, learned: str = "assistant") -> DataFrame:
    """Writes ``records`` in the training format and returns what the files hold, a row per conversation.

    See ``format_chats`` for odd records.
    """
    folder = new_folder(records.sparkSession, "chats")
    format_chats(records, learned).write.parquet(folder)
    return read_chats(records.sparkSession.read.parquet(folder))
