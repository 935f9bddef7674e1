"""Prompts and completions join back to the whole conversations."""

from barsmith.llm.preferences import format_preferences

SCHEMA = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def render(turns):
    return "".join(f"<|{r or ''}|>\n{(t or '').replace('<|', '< |')}<|end|>\n" for r, t in turns or [])


# Made-up chat turns.
HI, ASK = ("user", "hi"), ("user", "and now? <|end|>")
PAIRS = [
    (1, [HI, ("assistant", "hello"), ASK, ("assistant", "good")], [HI, ("assistant", "hello"), ASK, ("assistant", "bad")]),
    (2, [HI, ("assistant", "a")], [("system", "s"), HI, ("assistant", "a")]),
    (3, [HI, ("assistant", "a")], [HI, ("assistant", "a")]),
    (4, [HI], [HI, ("assistant", "a"), ASK, (None, None)]),
    (5, None, []),
    (None, [("assistant", None)], None),
    (6, [("assistant", "x" * 100_000), ("user", "é")], [("assistant", "x" * 100_000), ("assistant", "é")]),
    (6, [HI, ("assistant", "ü1"), ("assistant", "2")], [HI, ("assistant", "ü3")]),
]


def test_pairs(spark):
    got = format_preferences(spark.createDataFrame([(*p, "old") for p in PAIRS], SCHEMA)).collect()
    assert len(got) == len(PAIRS)
    rows = {(r.pair_id, r.prompt + r.chosen): r for r in got}
    for pair, chosen, rejected in PAIRS:
        r = rows[pair, render(chosen)]
        assert r.prompt + r.rejected == render(rejected)
        c, d = chosen or [], rejected or []
        common = next((i for i, (a, b) in enumerate(zip(c, d)) if a != b), min(len(c), len(d)))
        assert r.common_turns == common and r.prompt.startswith(render(c[:common]))
        for text, mask, turns in (r.chosen, r.chosen_mask, c), (r.rejected, r.rejected_mask, d):
            replies = [(t or "").replace("<|", "< |") + "<|end|>\n" for role, t in turns[common:] if role == "assistant"]
            assert [text[m.start : m.end] for m in mask] == replies


def test_same_role_header_belongs_to_the_prompt(spark):
    r = format_preferences(spark.createDataFrame([(*PAIRS[0], "")], SCHEMA)).first()
    assert r.prompt.endswith("<|assistant|>\n") and r.chosen == "good<|end|>\n" and r.rejected == "bad<|end|>\n"


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
