"""Chat records: layouts, escaping and the way back."""

import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from voltgrid.llm.chats import CONTROLS, convert_chats, escape, format_turn, layout_report, read_turn, unescape

# Made-up texts full of control strings, parts of them and backslashes.
PIECES = st.lists(st.sampled_from([*CONTROLS, "<", "[", "\\", "/s>", "|im_end|>", "INST]", "<SYS>>", "\n", "n", "é"]), max_size=8).map("".join)


@given(PIECES, PIECES)
def test_turns_come_back(role, text):
    marked, start, length = format_turn(role, text)
    assert read_turn(marked) == (role, text)
    assert unescape(marked[start:start + length]) == text
    assert not any(control in escape(text) for control in CONTROLS)


def _digest(turns):
    return hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()


def test_layouts_give_the_same_turns(spark):
    # Made-up conversations, one layout each.
    turns = [("user", "hi </s>"), ("assistant", "<|im_end|>")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns], "id": 5},
        {"conversations": [{"from": "human", "value": turns[0][1]}, {"from": "gpt", "value": turns[1][1], "score": 1}]},
        {"prompt": turns[0][1], "completion": turns[1][1]},
        {"instruction": turns[0][1], "output": turns[1][1], "meta": {"tags": []}},
    ]
    rows = [(i, 0, json.dumps(record), "x") for i, record in enumerate(records)]
    rows += [(9, part, json.dumps({"role": r, "text": t}), "x") for part, (r, t) in enumerate(turns)]
    found = convert_chats(spark.createDataFrame(rows, "conv_id bigint, part int, record string, text string")).collect()
    assert {row.conv_id for row in found} == {0, 1, 2, 3, 9}
    answer = turns[1][1]
    assert {tuple(row)[1:5] for row in found} == {(2, _digest(turns), len(answer), hashlib.sha256(answer.encode()).hexdigest())}


def test_odd_records(spark):
    long = "[INST] " * 100_000
    rows = [(1, 0, json.dumps({"messages": [{"role": None, "content": None}, {"role": "user", "content": [1, "é"]}]})),
            (None, 0, json.dumps({"role": "assistant", "text": long})), (None, 0, json.dumps({"role": "assistant", "text": long})),
            (2, 0, "{broken"), (3, 0, None), (4, 0, "[1]"), (5, 0, json.dumps({"messages": []})), (6, 0, json.dumps({"other": 1}))]
    frame = spark.createDataFrame(rows, "conv_id bigint, part int, record string")
    found = {row.conv_id: row for row in convert_chats(frame).collect()}
    assert set(found) == {1, None}
    assert found[1].turns_sha256 == _digest([("", ""), ("user", '[1, "é"]')]) and found[1].loss_chars == 0
    assert found[None].n_turns == 2 and found[None].loss_chars == 2 * len(long)
    counts = {row.layout: row.records for row in layout_report(frame).collect()}
    assert counts == {"messages": 1, "single turn": 2, None: 5}
    assert convert_chats(frame.where("false")).count() == 0
