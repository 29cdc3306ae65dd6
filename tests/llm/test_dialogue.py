"""Dialogues from each side, against a plain rendering; all turns are made up for the test."""

from riskweave.llm.dialogue import rotate_perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string, mask int"


def test_each_speaker_in_turn(table):
    turns = [(1, 0, "system", "Be brief.", 0), (1, 1, "ann", "Hi é", 0), (1, 2, "bob", "Hello", 0), (1, 2, "bob", "Hello", 0),
             (1, 3, "cy", None, 0), (1, 9, None, "?", 0), (1, None, "ann", "Bye", 0), (2, 5, "system", "Alone", 0),
             (None, 1, "ann", "lost", 0), (3, 4, "ann", "x" * 100_000, 0)]
    got = {}
    for r in sorted(rotate_perspectives(table(turns, SCHEMA), part_turns=4).collect(), key=lambda r: r.part):
        got.setdefault((r.conv_id, r.assistant), []).append(r)
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "cy"), (3, "ann")}
    said = [("system", "Be brief."), ("ann", "Hi é"), ("bob", "Hello"), ("cy", ""), (None, "?"), ("ann", "Bye")]
    for own in ("ann", "bob", "cy"):
        parts = got[1, own]
        assert [r.part for r in parts] == [0, 1, 2] and [r.n_turns for r in parts] == [4, 1, 1]
        role = lambda who: ("assistant" if who == own else "system" if who == "system" else f"user name={who}" if who else "user")
        assert "".join(r.text for r in parts) == "".join(f"<|im_start|>{role(w)}\n{t}<|im_end|>\n" for w, t in said)
        trained = [r.text[m.start:m.start + m.length] for r in parts for m in r.mask]
        assert trained == [f"{t}<|im_end|>" for w, t in said if w == own]


def test_no_turns(table):
    assert rotate_perspectives(table([], SCHEMA)).count() == 0


def test_a_part_carries_only_its_own_number(table):
    rows = [(1, 10 * i, f"speaker {i % 2}", "made up") for i in range(40)]
    got = rotate_perspectives(table(rows, "conv_id bigint, turn int, role string, text string"), part_turns=4)
    assert sorted(r.part for r in got.collect()) == sorted([*range(40)] * 2)
    joins = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert any(line.count("span#") == 2 for line in joins), joins
